"""Labelled pages that the page model learns from.

The pages are made up for training: common layouts, filled with invented words.
Every part of a page is labelled as main text or not.
"""

from __future__ import annotations

import random

#: Ways to enclose the main text, a part of it, and each kind of other content.  ``{}`` stands for the content.
MAIN = (
    "<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', '<div id="main-content">{}</div>',
    '<div class="post-body entry">{}</div>', '<section class="story">{}</section>', '<main><article>{}</article></main>',
    '<div class="article-text">{}</div>', '<div role="main">{}</div>', "<div>{}</div>",
)
OTHER = (
    "<nav>{links}</nav>", '<div class="menu">{links}</div>', '<div id="navigation">{links}</div>',
    '<header><div class="logo">{short}</div>{links}</header>', '<div class="header">{short}</div>',
    "<aside><h3>{short}</h3>{links}</aside>", '<div class="sidebar"><h3>{short}</h3>{text}</div>',
    '<div class="ad">{text}</div>', '<div class="advert banner">{short}</div>', '<div class="sponsored promo">{text}</div>',
    '<div class="cookie-notice">{text}</div>', '<div role="alert" class="notice">{text}</div>',
    '<form><label>{short}</label><input name="q"><button>{short}</button></form>', '<div class="newsletter-signup">{text}</div>',
    '<div class="related"><h3>{short}</h3>{links}</div>', '<div class="share social">{links}</div>',
    '<div class="breadcrumb">{links}</div>', '<div hidden>{text}</div>',
)
AFTER = (
    "<footer>&copy; {short}</footer>", '<div id="footer"><p>{text}</p>{links}</div>',
    '<section class="comments"><h3>{short}</h3><div class="comment"><p>{text}</p></div><div class="comment"><p>{text}</p>'
    "</div></section>", '<div id="comments"><ul><li><p>{text}</p></li><li><p>{text}</p></li></ul></div>',
    '<footer><p>{text}</p><ul><li>{short}</li></ul></footer>',
)


def labelled_pages(pages: int = 240, seed: int = 3) -> list[list[tuple[str, bool]]]:
    """Pages as lists of parts in order: markup, and whether its text is main text.

    The enclosing elements of the main text open and close in parts of their own.
    """
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
                        for _ in range(rng.randint(low, high)))
        return text.capitalize()

    def fill(pattern: str) -> str:
        out = pattern
        for name, make in (("{short}", lambda: words(1, 4)), ("{text}", lambda: words(3, 30) + rng.choice(("", ".", "."))), ("{links}", lambda: "<ul>" + "".join(
                f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 6))) + "</ul>")):
            while name in out:
                out = out.replace(name, make(), 1)
        return out

    result = []
    for _ in range(pages):
        parts = [(fill(p), False) for p in rng.sample(OTHER, rng.randint(0, 4))]
        start, end = rng.choice(MAIN).split("{}")
        parts.append((start, True))
        title = f"<h1>{words(1, 12)}</h1>"
        parts.append((f"<header>{title}</header>" if "article>" in start and rng.random() < 0.3 else title, True))
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.12:
                parts.append((fill(rng.choice(OTHER)), False))
            elif kind < 0.2:
                parts.append((f"<h2>{words(1, 6)}</h2>", True))
            elif kind < 0.28:
                parts.append(("<ul>" + "".join(f"<li>{words(1, 15)}</li>" for _ in range(3)) + "</ul>", True))
            elif kind < 0.34:
                parts.append((f"<blockquote>{words(4, 30)}.</blockquote>", True))
            else:
                link = f' <a href="/">{words(1, 3)}</a>' if rng.random() < 0.2 else ""
                parts.append((f"<p>{words(1, 80)}{link}.</p>", True))
        if rng.random() < 0.2:
            parts.append((fill(rng.choice(AFTER[2:4])), False))
        parts.append((end, True))
        parts += [(fill(p), False) for p in rng.sample(OTHER, rng.randint(0, 2)) + rng.sample(AFTER, rng.randint(0, 2))]
        result.append(parts)
    return result
