"""Labelled web pages on which the extraction model is trained.

The layouts are made up for training.  ``data-main`` marks an element whose
text is the main text, ``data-rest`` one inside it whose text is not; both
hold for everything below.  Words in braces stand for text of a usual length:
``{p}`` a paragraph, ``{s}`` a sentence, ``{t}`` a title, ``{w}`` a word or
three, ``{links}`` a list of links.
"""

from __future__ import annotations

import random

LAYOUTS = [
    # News and blogs with the elements of HTML5.
    "<body><header><h1>{w}</h1><nav><ul>{links}</ul></nav></header><main><article data-main><h1>{t}</h1><p>{p}</p><p>{s}</p><h2>{t}</h2><p>{p}</p>"
    "<ul><li>{s}</li><li>{w}</li></ul><blockquote><p>{s}</p></blockquote><p>{w}</p></article></main><aside><h3>{w}</h3><p>{s}</p><ul>{links}</ul></aside>"
    "<footer><p>{s}</p><ul>{links}</ul></footer></body>",
    "<body><nav>{links}</nav><div class='ad'>{s}</div><article data-main><h1>{t}</h1><p>{w}</p><p>{p}</p><p>{s}</p><p>{p}</p></article><footer>{s}</footer></body>",
    "<body><nav><ul>{links}</ul></nav><article data-main><header><h1>{t}</h1></header><p>{p}</p><figure><figcaption>{s}</figcaption></figure><p>{p}</p>"
    "<aside data-rest><p>{s}</p>{links}</aside><p>{s}</p><div class='ad advert' data-rest><p>{s}</p></div><p>{p}</p></article>"
    "<section class='comments' id='comments'><h2>{w}</h2><div class='comment'><p>{s}</p></div><div class='comment'><p>{p}</p></div><form><label>{w}</label></form></section>"
    "<footer>{s}</footer></body>",
    "<body><div class='cookie notice banner' role='alert'><p>{s}</p><button>{w}</button></div><header><p>{w}</p>{links}</header><main data-main><h1>{t}</h1><p>{p}</p>"
    "<table><tr><th>{w}</th><td>{w}</td></tr></table><p>{p}</p><form data-rest><p>{s}</p><label>{w}</label></form></main><footer><small>{s}</small></footer></body>",
    # Older pages, with names only in classes and ids.
    "<body><div id='header'><div class='logo'>{w}</div><div id='menu' class='nav menu'><ul>{links}</ul></div></div><div id='wrapper' class='container'>"
    "<div id='sidebar' class='sidebar'><h3>{w}</h3><ul>{links}</ul><p>{s}</p></div><div id='content' class='content main' data-main><h1>{t}</h1><p>{p}</p><p>{s}</p><h2>{w}</h2><p>{p}</p></div>"
    "</div><div id='footer' class='footer'><p>{s}</p></div></body>",
    "<body><div class='top header'><p>{s}</p></div><div class='page'><div class='post entry' data-main><h2>{t}</h2><div class='text body'><p>{p}</p><p>{p}</p><p>{s}</p></div></div>"
    "<div class='share social'>{links}</div><div class='related'><h3>{w}</h3><ul>{links}</ul><p>{s}</p></div><div class='comments'><div class='comment reply'><p>{p}</p></div><div class='comment'><p>{s}</p></div></div></div>"
    "<div class='bottom footer copyright'><p>{s}</p></div></body>",
    "<body><div class='breadcrumb'>{links}</div><div class='article story' data-main><h1>{t}</h1><p>{s}</p><p>{p}</p><div class='promo sponsored ad' data-rest><p>{s}</p></div><p>{p}</p><pre>{s}</pre></div>"
    "<div class='newsletter subscribe'><form><p>{s}</p></form></div><div class='widget'><p>{s}</p></div></body>",
    "<body><header><a>{w}</a></header><div class='post body' data-main><h2>{t}</h2><p>{s}</p><p>{p}</p></div><div id='comments' class='comments'><p>{p}</p><p>{s}</p></div><footer>{s}</footer></body>",
    "<body><main data-main><h1>{t}</h1><p>{p}</p><form class='signup' data-rest><p>{s}</p><p>{s}</p></form><section class='comments reviews' data-rest><p>{p}</p><p>{s}</p></section></main></body>",
    "<div id='main' data-main><h1>{t}</h1><p>{p}</p><p>{w}</p></div><div class='sidebar'><p>{s}</p></div><div class='notice warning'><p>{s}</p></div>",
    # Text without any names.
    "<body><div><ul>{links}</ul></div><div data-main><p>{p}</p><p>{p}</p><p>{s}</p><p>{p}</p></div><div><p>{links}</p></div></body>",
    "<body><table><tr><td>{links}</td><td data-main><h1>{t}</h1><p>{p}</p><p>{p}</p></td></tr></table><p>{links}</p></body>",
]

WORDS = "time year people way day man thing woman life child world school state family student group country problem hand part place case week company system".split()


def labelled_pages(copies: int = 20, seed: int = 3) -> list[str]:
    """Every layout ``copies`` times, filled with text of different lengths."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(low, high)))

    fill = {
        "{p}": lambda: ". ".join(words(5, 18) for _ in range(rng.randint(2, 7))) + ".",
        "{s}": lambda: words(2, 14) + rng.choice([".", ".", ".", "!", ""]),
        "{t}": lambda: words(3, 10),
        "{w}": lambda: words(1, 3),
        "{links}": lambda: "".join(f"<li><a href='#'>{words(1, 3)}</a></li>" for _ in range(rng.randint(3, 8))),
    }
    pages = []
    for _ in range(copies):
        for page in LAYOUTS:
            for name, text in fill.items():
                while name in page:
                    page = page.replace(name, text(), 1)
            pages.append(page)
    return pages
