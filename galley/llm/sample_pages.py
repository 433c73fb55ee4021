"""Invented web pages with their main text, to train the extractor on.

The words are random, so that nothing but the markup, the order and the shape of blocks can be learned.
"""

from __future__ import annotations

import random

ARTICLE_PARTS = ("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}<br>", "<p><b>{}</b></p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                 "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>")
ARTICLE_SHELLS = ("<article>{}</article>", "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>', '<div id="main-content">{}</div>',
                  '<div class="post"><div class="entry">{}</div></div>', '<section class="article-body">{}</section>', '<div class="story text">{}</div>', "<div>{}</div>")
#: What surrounds or interrupts the main text: menus, headers, sidebars, notices, adverts, forms and comments.
LINKS = ("<nav><ul>{}</ul></nav>", '<ul class="menu">{}</ul>', '<div class="nav navigation"><ul>{}</ul></div>', '<div class="breadcrumb"><ul>{}</ul></div>',
         '<aside><ul>{}</ul></aside>', '<div class="related"><ul>{}</ul></div>', '<div class="share social"><ul>{}</ul></div>', '<div class="tags"><ul>{}</ul></div>')
BLOCKS = ("<header><p>{}</p></header>", '<div id="header">{}</div>', "<aside><p>{}</p></aside>", '<div class="sidebar"><h3>{}</h3></div>', '<div class="sidebar widget"><p>{}</p></div>', '<div class="ad">{}</div>',
          '<div class="ads advert"><p>{}</p></div>', '<div class="advertisement banner">{}</div>', '<div class="sponsored promo"><p>{}</p></div>', '<div class="cookie-notice"><p>{}</p></div>',
          '<div class="notice alert">{}</div>', '<div id="cookie-consent" class="popup"><p>{}</p></div>', '<form><label>{}</label><button>ok</button></form>', '<form class="newsletter subscribe"><p>{}</p></form>', '<div class="login signup">{}</div>')
COMMENTS = ('<section class="comments">{}</section>', '<div id="comments"><ol>{}</ol></div>', '<div class="comment-list">{}</div>', '<section id="discussion" class="replies">{}</section>')
COMMENT = ("<p>{}</p>", '<div class="comment"><p>{}</p></div>', "<li><p>{}</p></li>", "<article><p>{}</p></article>")
FOOTERS = ("<footer>&copy; {}</footer>", "<footer><p>{}</p></footer>", '<div id="footer" class="copyright">{}</div>')


def sample_pages(n: int = 600, seed: int = 7) -> list[tuple[str, str]]:
    """``n`` pages as (html, main text), the same for the same seed."""
    rng = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(rng.choices("abcdefghijklmnoprstuvz", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + rng.choice(["", ".", ".", "?"])

    def links() -> str:
        return rng.choice(LINKS).format("".join(f'<li><a href="/x">{text(1, 4)}</a></li>' for _ in range(rng.randint(2, 8))))

    def aside() -> str:
        return links() if rng.random() < 0.3 else rng.choice(BLOCKS).format(text(3, 40))

    def comments() -> str:
        return rng.choice(COMMENTS).format("".join(rng.choice(COMMENT).format(text(5, 80)) for _ in range(rng.randint(1, 5))))

    pages = []
    for _ in range(n):
        main = [text(2, 12)]
        inner = [f"<h1>{main[0]}</h1>" if rng.random() < 0.9 else f"<header><h1>{main[0]}</h1></header>"]
        for _ in range(rng.randint(0, 12)):
            main.append(text(2, 120))
            inner.append(rng.choice(ARTICLE_PARTS).format(main[-1]))
            if rng.random() < 0.12:
                inner.append(aside())
        if rng.random() < 0.2:
            inner.append(comments())
        parts = [aside() for _ in range(rng.randint(0, 3))] + [rng.choice(ARTICLE_SHELLS).format("".join(inner))]
        parts += [comments()] * (rng.random() < 0.4) + [aside() for _ in range(rng.randint(0, 2))] + [rng.choice(FOOTERS).format(text(3, 20))] * (rng.random() < 0.8)
        pages.append(("<html><body>" + "".join(parts) + "</body></html>", "\n".join(main)))
    return pages
