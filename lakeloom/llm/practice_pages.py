"""Made-up pages on which the block labeller learns what page furniture looks like."""

from __future__ import annotations

from random import Random

#: Starts every block of main text in a practice page.
MARK = "\u0001"

_FURNITURE = {
    "nav": ["<nav>{links}</nav>", "<div class='menu'>{links}</div>", "<div id='navigation'>{links}</div>", "<ul class='nav breadcrumb'>{items}</ul>"],
    "header": ["<header><p>{short}</p>{links}</header>", "<div class='site-header'><div class='logo'>{short}</div>{links}</div>", "<div id='header'><h2>{short}</h2></div>"],
    "notice": ["<div class='cookie-notice'><p>{text}</p></div>", "<div class='notice'>{text}</div>", "<div class='banner consent'><p>{short}</p></div>", "<div role='alert'>{short}</div>"],
    "advert": ["<div class='ad'>{short}</div>", "<div class='ads'><p>{text}</p></div>", "<div class='advert'>{text}</div>", "<aside class='promo sponsored'><p>{text}</p></aside>"],
    "form": ["<form><label>{short}</label><p>{short}</p></form>", "<div class='newsletter'><form><p>{text}</p></form></div>", "<form class='search'><div>{short}</div></form>"],
    "side": ["<aside><h3>{short}</h3><p>{text}</p></aside>", "<div class='sidebar'><h3>{short}</h3>{links}</div>", "<div class='related'><h3>{short}</h3>{links}</div>", "<div class='share social'>{links}</div>"],
    "comments": ["<div class='comments'><h3>{short}</h3><div class='comment'><p>{text}</p></div><div class='comment'><p>{text}</p></div></div>", "<section id='comments'><p>{text}</p><p>{text}</p></section>"],
    "footer": ["<footer>{short}</footer>", "<footer><p>{text}</p>{links}</footer>", "<div class='footer'>{text}</div>", "<div id='footer'><p>{short}</p></div>"],
}
_BODIES = ["<article>{}</article>", "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div class='content'>{}</div>", "<div id='content'><div class='post'>{}</div></div>", "<div class='article-body'>{}</div>", "<section class='entry'>{}</section>", "<div>{}</div>"]
_PIECES = ["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<p><b>{}<br>", "<div>{}</div>", "<p><a href='/'>{}</a></p>", "<table><tr><td>{}</td><td>{}</td></tr></table>"]


def practice_page(random: Random) -> str:
    """A page of random words in a random layout; blocks of main text start with ``MARK``."""

    def words(low: int, high: int) -> str:
        return " ".join("".join(random.choices("aeiounrstldmkp", k=random.randint(2, 9))) for _ in range(random.randint(low, high)))

    def furniture(kind: str) -> str:
        links = "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(random.randint(2, 8)))
        form = random.choice(_FURNITURE[kind])
        while "{text}" in form or "{short}" in form:
            form = form.replace("{text}", words(5, 60), 1).replace("{short}", words(1, 12), 1)
        return form.replace("{links}", f"<ul>{links}</ul>").replace("{items}", links)

    def some(*kinds: str) -> str:
        return "".join(furniture(kind) for kind in kinds if random.random() < 0.5)

    pieces = [f"<h1>{MARK}{words(2, 12)}</h1>"] if random.random() < 0.8 else []
    for _ in range(random.choice([0, 1, 2, 4, 8, 16])):
        piece = random.choice(_PIECES)
        pieces.append(piece.format(*[MARK + words(1, random.choice([4, 40, 150])) for _ in range(piece.count("{}"))]))
        if random.random() < 0.06:
            pieces.append(furniture(random.choice(["advert", "side", "form"])))
    body = random.choice(_BODIES).format("".join(pieces))
    return f"<html><head><title>{words(2, 6)}</title></head><body>{some('notice', 'nav', 'header', 'nav', 'advert', 'form')}{body}{some('comments', 'side', 'advert', 'form', 'notice')}{furniture('footer')}</body></html>"
