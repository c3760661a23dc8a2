"""Text operators for preparing language-model training data.

Each module holds one operator as functions on DataFrames or columns;
``coinscope.llm.queries`` applies them to the text tables with production
parameters.  Nothing else in the library imports this subpackage.
"""
