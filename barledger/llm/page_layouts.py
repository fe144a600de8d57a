"""Labelled example pages, made up, from which the extraction model learns.

Each layout is a page with its main text inside elements marked ``data-main`` and
everything else around it. ``$p`` stands for a paragraph, ``$s`` for a few words,
``$h`` for a heading and ``$l`` for a list of links; all are filled with random
syllables, so a model can learn structure and shape, but no vocabulary.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    "<nav><ul>$l</ul></nav><div class=ad>$s. $s.</div><article data-main><h1>$h</h1>$p$p$p$p</article><footer>&copy; $s &middot; $s.</footer>",
    "<nav>$l</nav><article data-main><h1>$h</h1>$p<p>$s</p></article><footer>$s</footer>",
    "<div class='ad banner'>$s.</div><article data-main><h1>$h</h1><p>$s.</p><p>$s</p>$p<p>$s</p><p>$s</p></article><footer>&copy; $s</footer>",
    "<header><a href=/>$s</a><p>$s</p></header><main data-main><h1>$h</h1>$p$p<h2>$h</h2>$p<ul><li>$s</li><li>$s</li></ul>$p</main>"
    "<aside><h3>$s</h3>$p$l</aside><section class=comments><h3>$s</h3>$p<p>$s</p>$p</section><footer>$l$s</footer>",
    "<div id=menu>$l</div><div class=content><div class='post entry' data-main><h1>$h</h1>$p$p$p<blockquote>$s.</blockquote>$p</div></div>"
    "<div class=sidebar><h4>$s</h4>$p$l</div><div id=comments><div class=comment>$p</div><div class=comment><p>$s</p></div></div><div id=footer>$s</div>",
    "<div class='cookie-notice'>$p<button>$s</button></div><article><div data-main><h1>$h</h1>$p$p</div><aside class=ad>$s</aside>"
    "<div data-main>$p$p</div><form><label>$s</label><p>$s</p><button>$s</button></form><section id=comments>$p$p</section></article><footer>$p</footer>",
    "<article><header><h1 data-main>$h</h1></header><div data-main>$p$p$p</div><footer>$s</footer><div class='comment reader'>$p</div></article>",
    "<div data-main><h1>$h</h1>$p$p$p</div>",
    "<table><tr><td class=navigation>$l</td><td class=text data-main><h2>$h</h2>$p$p$p</td><td class=related>$l$s</td></tr></table><p class=copyright>$s</p>",
    "<div role=navigation>$l</div><div role=alert class=notice><p>$p</p></div><div class=article data-main><h1>$h</h1>$p<div class=text>$p$p</div></div>"
    "<div class='share social'>$l</div><div class='newsletter subscribe'><h3>$s</h3>$p<form>$s</form></div><div class=footer>$s $l</div>",
    "<body><main><article data-main><h1>$h</h1>$p$p$p$p</article><div class=promo>$p</div><div class=advertisement>$p</div></main><aside>$p$p</aside></body>",
    "<div class=header><p>$s</p></div><div class=main data-main>$p$p$p</div><div class=sponsored>$p</div><div class=disclaimer>$p</div>",
]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa xe yi zo lan mer tin dor sul".split()


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)).capitalize()


def labelled_pages(copies: int = 40, seed: int = 5) -> list[str]:
    """Every layout, filled ``copies`` times."""
    rng = random.Random(seed)

    def filled(mark: re.Match) -> str:
        kind = mark[0]
        if kind == "$p":
            sentences = " ".join(_words(rng, rng.randint(1, 25)) + rng.choice(["", ".", "."]) for _ in range(rng.choice([1, 1, 2, 4, 8])))
            return f"<p>{sentences}</p>"
        if kind == "$l":
            return "".join(f"<li><a href=#>{_words(rng, rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(2, 7)))
        return _words(rng, rng.randint(1, 12 if kind == "$h" else 8)) + rng.choice(["", "."])

    return [re.sub(r"\$[phls]", filled, layout) for _ in range(copies) for layout in LAYOUTS]
