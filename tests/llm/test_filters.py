import random
import re

import pytest
from pyspark.sql import functions as F

from barledger.llm.decontamination import contaminated_words, contamination_report, drop_contaminated, remove_contaminated_spans
from barledger.llm.licenses import TemplateAutomaton, _hashes, scan_licenses
from barledger.llm.page_text import extract_main_text
from barledger.llm.repeated_text import drop_repeated_text
from barledger.llm.url_filter import judge_urls


def test_contamination(spark, docs):
    phrase = " ".join(f"w{i * 7 % 97}" for i in range(5, 17))
    items = [(1, phrase.upper()), (2, "ONE, two!"), (3, None), (4, ""), (5, phrase)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in contamination_report(docs, benchmark).collect()}
    assert (rows[0].n_hit, rows[0].n_items) == (12, 2)
    assert (rows[6].n_words, rows[6].n_hit, rows[7].n_hit) == (2, 2, 2)
    assert not rows[3].contaminated and rows[3].n_words == 0
    assert 0 not in {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    cut = {r.doc_id: r.text for r in remove_contaminated_spans(docs, benchmark).collect()}
    assert phrase not in cut[0] and cut[0].startswith("w0 ") and cut[10] == docs.where("doc_id = 10").first().text
    assert contamination_report(docs, benchmark.where("false")).where("contaminated").count() == 0
    assert contamination_report(docs.where("false"), benchmark).count() == 0


def hits(texts, items):
    """Per document: words inside any window of an item, and the items, by trying every place."""
    words = {k: [re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in v] for k, v in {"d": texts, "i": items}.items()}
    out = []
    for doc in words["d"]:
        hit, found = set(), set()
        for i, item in enumerate(words["i"]):
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else ()
            for at in range(len(doc) - size + 1):
                if tuple(doc[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(i))
        out.append((len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("broadcast_windows", [1000, 0])
def test_contaminated_words_equal_brute_force(spark, docs, broadcast_windows):
    rng = random.Random(4)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)] + [" ".join(rng.choices("abcdé", k=20000))]
    items = [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(12)] + [texts[0][20:90], None, "É"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in contaminated_words(table, benchmark, broadcast_windows).collect()}
    assert found == {i: h for i, h in enumerate(hits(texts, items)) if h[0]}


def test_stages_keep_clashing_columns(spark, docs):
    names = ["n_removed", "kept_text", "spans", "n_hit", "hash", "score"]
    wide = docs.select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    items = spark.createDataFrame([(1, "ONE, two!")], "item_id long, text string")
    for out in (drop_repeated_text(wide), drop_contaminated(wide, items), remove_contaminated_spans(wide, items)):
        assert out.columns == wide.columns
        assert {tuple(r)[2:] for r in out.collect()} == {tuple(names)}


@pytest.mark.parametrize(
    "text, words",
    [("a b e", 3), ("a x b e", 4), ("a x y b e", 5), ("a x y z b e", 0), ("a b c d e", 5), ("a b c e", 0)],
)
def test_template_regions(text, words):
    assert TemplateAutomaton("a [{2}] b [c d] e").matched(_hashes(text).tolist()) == words


def test_licenses(spark):
    texts = ["Text. Licensed under CC BY-NC 4.0.", "All rights reserved; all rights reserved", None, "licensed under the mit licence"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in rows] == [
        (1, 3, 3, "cc-by,cc-by-nc-4.0"), (2, 0, 3, "reserved"), (0, None, None, ""), (0, None, None, ""),
    ]


MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

- Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

- Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.

- Neither the name of the copyright holder nor the names of its contributors
  may be used to endorse or promote products derived from this software without
  specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
GPL = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
"""


def test_full_licence_texts(spark):
    # The changed texts are made up: each alters mandatory wording after the opening sentence.
    cases = [
        (MIT, "mit"),
        (MIT.replace('"AS IS"', "“AS IS”").replace("NONINFRINGEMENT", "NON-INFRINGEMENT"), "mit"),
        (MIT.replace("shall be included", "may be included"), ""),
        (BSD, "bsd"),
        (BSD[: BSD.index("- Neither")] + BSD[BSD.index("THIS SOFTWARE") :], "bsd"),
        (BSD.replace("must retain", "need not retain"), ""),
        (GPL, "gpl,gpl-3.0"),
        (GPL.replace("version 3", "version 2"), "gpl,gpl-2.0"),
        (GPL.replace("redistribute", "read"), "gpl"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == [labels for _, labels in cases]


def test_urls(spark):
    urls = [
        ("https://A.Example.org/es/1?q", "example.org/es/", "block"),
        ("http://x.org", None, "allow"),
        ("http://x.org/a", "org/", "allow"),
        ("http://spam-farm.example.net/", None, "block"),
        ("http://good.example.net/#a", None, "allow"),
        ("no url", None, "allow"),
        (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    rows = judge_urls(pages).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [u[1:] for u in urls]
    hosts = [f"h{i}.net" for i in range(3000)]
    many = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    from pyspark.sql import functions as F

    blocked = judge_urls(many, listed=F.col("key").rlike("7")).where("verdict = 'block'").collect()
    assert {r.host for r in blocked} == {h for h in hosts if re.search("7", h)}


@pytest.mark.parametrize("keys_per_cascade", [10_000, 1200])
def test_urls_against_a_table_of_listed_hosts(spark, keys_per_cascade):
    hosts = [f"h{i}.net" for i in range(2000)] + ["hot.net"] * 1500
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)] + [(None, None), (1, "")], "page_id long, url string")
    # Names in capitals, repeated, null, and of hosts that no page has.
    names = [f"H{i}.net" for i in range(0, 4000, 3)] + ["hot.net", "hot.net", None]
    listed = spark.createDataFrame([(h, "x") for h in names], "host string, key string")
    rows = judge_urls(pages, listed=listed, keys_per_cascade=keys_per_cascade).collect()
    wanted = {h.lower() for h in names if h}
    assert sorted(r.host for r in rows) == sorted([*hosts, "", ""])
    assert all((r.verdict == "block") == (r.host in wanted) for r in rows)
    none = listed.where("false")
    assert judge_urls(pages, listed=none, keys_per_cascade=keys_per_cascade).where("verdict = 'block'").count() == 0
    assert judge_urls(pages.where("false"), listed=listed).count() == 0


def test_page_text(spark):
    # A made-up page with an unclosed tag, a comment section and a script.
    html = (
        "<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Head &amp; line</h1>"
        "<p><b>First   part.<br><p>Second part of this text.</p><script>var a='<p>no</p>'</script></article>"
        "<section class=comments><p>Nice, thanks for sharing.</p></section><footer>&copy; me</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert rows[1].text == "Head & line\n\nFirst part.\n\nSecond part of this text."
    assert (rows[1].n_chars, rows[2].text, rows[3].n_chars) == (len(rows[1].text), "", 0)


def test_page_text_keeps_formulas_and_text_after_self_closed_tags(spark):
    # A made-up article; nothing closes its second drawing and its second formula but their own slash.
    html = (
        "<article><h1>Energy</h1><p>We know that <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow>"
        "<annotation encoding='application/x-tex'>E=m</annotation></semantics></math> holds.</p>"
        "<p>A drawing <svg><text>label</text></svg>stands here.</p><p>An icon <svg class='icon' />stands here.</p>"
        "<p>An empty formula <math/>stands here.</p><p>This is the last sentence of the text.</p></article>"
    )
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_main_text(pages).first().text.split("\n\n") == [
        "Energy", "We know that E=m holds.", "A drawing stands here.", "An icon stands here.", "An empty formula stands here.",
        "This is the last sentence of the text.",
    ]


def test_page_text_under_many_class_names(spark):
    # A made-up page whose sections each hold a wrapper with 26 class words.
    wrapper = f"<div class='{' '.join(c * 3 for c in 'abcdefghijklmnopqrstuvwxyz')}'>"
    text = "This sentence is as long as any other of the page and says nothing."
    html = "".join(
        f"<{tag}>{wrapper}<p>{kind} {text}</p></div></{tag.split()[0]}>"
        for tag, kind in [("article", "Story."), ("section class=comments", "Reader."), ("footer", "Legal.")]
    )
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_main_text(pages).first().text == f"Story. {text}"
