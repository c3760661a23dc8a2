"""Links misspelt names to a list of known ones.

Names within two edits become equal when up to two characters are taken out of
each.  Only names that meet in such a shortened form are compared letter by
letter, so common syllables and endings bring no pairs together and the work grows
with the names that look alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trigrams(name: Column) -> Column:
    """Distinct runs of three characters, the padded ends included."""
    padded = F.concat(F.lit("  "), name, F.lit("  "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)))


# Names longer than this have too many shortened forms and are cut into parts.
LONG_NAME = 40


def shortened(text: Column, edits: int) -> Column:
    """Every form of ``text`` that lacks up to ``edits`` of its characters."""
    forms = F.array(F.struct(text.alias("text"), F.lit(1).alias("at")))
    for _ in range(edits):
        # Characters go from left to right; a place behind the end takes none.
        forms = F.flatten(F.transform(forms, lambda form: F.transform(
            F.sequence(form["at"], F.length(form["text"]) + 1),
            lambda at: F.struct(F.concat(F.substring(form["text"], F.lit(1), at - 1), F.substring(form["text"], at + 1, F.length(form["text"]))).alias("text"), at.alias("at")),
        )))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form["text"])))


def parts(text: Column, edits: int, of_length: Column, shift: int) -> Column:
    """The ``edits + 1`` equal parts of a name of length ``of_length``, looked for
    in ``text`` up to ``shift`` places aside.  One of them survives all edits."""
    size = F.floor(of_length / (edits + 1)).cast("int")
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda n: F.transform(
        F.sequence(F.lit(-shift), F.lit(shift)), lambda by: F.xxhash64(of_length, n, F.substring(text, n * size + by + 1, size))
    )))


def nearest_names(names: DataFrame, known: DataFrame, name: str, max_edits: int = 2) -> DataFrame:
    """``(<name>, nearest, edits, ambiguous)`` of names within ``max_edits``
    changed, added or missing characters of a known one.

    Letter case and outer spaces do not count.  Where several known names are
    equally near, each gives a row and ``ambiguous`` is true.  A name with
    nothing near gives none.  One edit changes at most three trigrams, so no pair
    within ``max_edits`` is missed unless its names are too short to tell apart:
    those of up to three characters an edit must share one.
    """

    def indexed(df: DataFrame, column: str, asked: bool) -> DataFrame:
        plain = F.lower(F.trim(column))
        rows = df.where(F.length(plain) > 0).select(F.col(column).alias(f"_{column}"), plain.alias("_text")).distinct()
        text, length = F.col("_text"), F.length("_text")
        lengths = F.sequence(length - max_edits, length + max_edits) if asked else F.array(length)
        cut = F.flatten(F.transform(lengths, lambda n: parts(text, max_edits, n, max_edits if asked else 0)))
        none = F.array().cast("array<bigint>")
        # Two names of about the limit's length meet in one way or the other.
        keys = F.concat(
            F.when(length <= LONG_NAME + max_edits, shortened(text, max_edits)).otherwise(none),
            F.when(length > LONG_NAME, cut).otherwise(none),
        )
        return rows.select(f"_{column}", "_text", F.explode(F.array_distinct(keys)).alias("_key"))

    asked = indexed(names, name, True).withColumnsRenamed({f"_{name}": "_asked", "_text": "_asked_text"})
    listed = indexed(known, name, False).withColumnsRenamed({f"_{name}": "_listed"})
    grams, asked_grams = trigrams(F.col("_text")), trigrams(F.col("_asked_text"))
    need = F.greatest(F.greatest(F.size(grams), F.size(asked_grams)) - 3 * max_edits, F.lit(1))
    pairs = (
        asked.join(listed.hint("merge"), "_key")
        .withColumn("edits", F.levenshtein("_asked_text", "_text", max_edits))
        .where(F.col("edits").between(0, max_edits))
        .select("_asked", "_asked_text", "_listed", "_text", "edits")
        .distinct()
        .where(F.size(F.array_intersect(grams, asked_grams)) >= need)
    )
    of_name = Window.partitionBy("_asked")
    nearest = pairs.withColumn("_least", F.min("edits").over(of_name)).where("edits = _least")
    return nearest.select(
        F.col("_asked").alias(name), F.col("_listed").alias("nearest"), "edits", (F.count(F.lit(1)).over(of_name) > 1).alias("ambiguous")
    )
