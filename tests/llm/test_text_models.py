"""Language identification, scores, page text and pseudonyms. All texts and values are made up for the tests."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.llm import ppm
from loomstat.llm.language import fit_language_model, identify_languages
from loomstat.llm.page_text import extract_pages, main_text
from loomstat.llm.pseudonyms import check_sum, permute_digits, pseudonymise
from tests.conftest import sf_dir

TEXTS = ["the whale and the sea", "The sea, the SEA", "a  whale\tsank", "", None, "one", "éa b " * 50, "x" * 3000]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf_dir()}/documents.parquet").where("lang is not null and text is not null")
    model = fit_language_model(docs.where("doc_id % 4 != 2"))
    found = identify_languages(docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "abc abc", "x"), (2, None, "x"), (None, "123 !?", "y"), (3, "", None), (4, "zzz", "y")],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, fit_language_model(docs)).collect()}
    assert got[1][0] == "x" and got[4][0] == "y" and 0.5 < got[1][1] <= 1
    assert got[2] == got[3] == got[None] == ("und", 0.0)
    nothing = fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_word_scores_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(fold)), None] for t in TEXTS]
    count = Counter(t for own in tokens[:5] for t in own)
    whole = sum(count.values())
    for r in ppm.score(docs, ppm.learn(docs.where("doc_id < 5"))).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in count for t in own), whole)
        assert math.isclose(r.base_score, sum(math.log10((count[t] + 1) / (whole + len(count) + 1)) for t in own))
        assert -math.inf < r.score < 0


def test_next_byte_probabilities_sum_to_one(spark):
    counted = ppm.learn(spark.createDataFrame([(t,) for t in TEXTS], "text string")).strings.toArrow()
    model = ppm.ContextModel(ppm.contexts(counted["item"].to_numpy().view(np.uint64), counted["n"].to_numpy(), range(ppm.ORDER + 1)))
    for context in (b"\n\n\n\n\n", b"elahw", b" eht ", b"qqqqq", b"xxxxx"):
        strings = np.uint64(int.from_bytes(context, "big")) << np.uint64(8) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** model.costs(strings)).sum(), 1)


def _plain_score(text, counts):
    """Partial matching one byte at a time; ``counts`` holds the bytes that follow each context."""
    words = b" ".join(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
    data, score = b"\n" * 5 + words + b"\n", 0.0
    for i in range(5, len(data)):
        known = set()
        for size in range(5, -1, -1):
            after = {b: n for b, n in counts.get(data[i - size : i], {}).items() if b not in known}
            if not after:
                continue
            if data[i] in after:
                score += math.log10((after[data[i]] - 0.5) / sum(after.values()))
                break
            score += math.log10(len(after) / 2 / sum(after.values()))
            known |= set(after)
        else:
            score -= math.log10(256 - len(known))
    return score


@pytest.mark.parametrize("most", [ppm.MOST_STRINGS, 40, 0])
def test_context_scores_match_plain_python(spark, monkeypatch, most):
    monkeypatch.setattr(ppm, "MOST_STRINGS", most)  # how much of the table goes to every task must not matter
    texts = [*TEXTS, "the whale sank the ship", "a sea of zebras", "xxxxxy", "\u4e2d\u6587 the sea"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {}
    for text in texts[:8]:
        words = b" ".join(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
        data = b"\n" * 5 + words + b"\n"
        for i in range(5, len(data)):
            for size in range(6):
                counts.setdefault(data[i - size : i], Counter())[data[i]] += 1
    got = {r.doc_id: r.score for r in ppm.score(docs, ppm.learn(docs.where("doc_id < 8"))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert math.isclose(got[i], _plain_score(text, counts), rel_tol=1e-9), text


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = ppm.score(docs, ppm.learn(docs.limit(0))).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) and math.isclose(row.score, -3 * math.log10(256))


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><div id="wrap"><header><h1>Site</h1></header>
<div class="x"><ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul></div><div class="post"><h2>Title</h2>
<p>First   paragraph &amp; more,<br>with quite <b>some</b> words.<p>Short.<ul><li>one</li><li>two</li></ul>
<script>var t = "</p>";</script><p>Another long paragraph, which says more about it all.</p></div>
<div class="ad">Buy this now, it is good, really.</div><section id="comments"><p>Great post, I liked it.</p></section>
<form><p>Your name, please.</p></form></div><footer>&copy; us</footer></body></html>"""


def test_page_text():
    assert main_text(PAGE).split("\n") == ["Title", "First paragraph & more, with quite some words.", "Short.", "one", "two",
                                           "Another long paragraph, which says more about it all."]
    assert main_text(None) == main_text("") == main_text("<p>") == ""
    assert main_text("plain <b text") == "plain <b text"


def _paragraphs(first, last):
    return [f"Paragraph {i} tells of the harbour, the ships and the people who worked there, year after year." for i in range(first, last)]


def test_page_text_with_one_large_block():
    first, second, code = _paragraphs(0, 2), _paragraphs(2, 4), "let x = 1; " * 300
    menu = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul>"
    for block in ("<pre>{}</pre>", "<blockquote><p>{}</p></blockquote>", "<div>{}</div>", "<section><p>{}</p></section>"):
        page = f"<body>{menu}<div><h1>Ships</h1><p>{'<p>'.join(first)}</p>{block.format(code)}<h2>Later</h2><p>{'<p>'.join(second)}</p></div>"
        assert main_text(page).split("\n") == ["Ships", *first, code.strip(), "Later", *second]
    parts = [["One", *_paragraphs(0, 9), "Short."], ["Two", *_paragraphs(9, 11), "Brief."]]
    page = "".join(f"<section><h2>{h}</h2><p>{'<p>'.join(rest)}</p></section>" for h, *rest in parts)
    assert main_text(f"<body>{menu}<div>{page}</div>").split("\n") == parts[0] + parts[1]


def test_page_text_under_misleading_names():
    texts = _paragraphs(0, 4)
    article = f"<h1>Ships</h1><p>{'</p><p>'.join(texts)}</p><ul><li><a href=1>A list of ships</a></li></ul>"
    whole = ["Ships", *texts, "A list of ships"]
    rest = '<nav><a href=1>Home</a></nav>{}<div id="comments"><article><p>Great post, I liked it, really.</p></article></div>'
    for wrapped in (f"<form>{article}</form>", f'<div class="content with-sidebar">{article}</div>',
                    f'<div class="widget"><article>{article}</article></div>'):
        assert main_text(rest.format(wrapped)).split("\n") == whole
    widgets = "".join(f'<div class="elementor-widget-container"><p>{t}</p></div>' for t in texts)
    assert main_text(rest.format(f"<div>{widgets}</div>")).split("\n") == texts


def test_page_text_keeps_linked_headlines_and_drops_footers():
    texts = _paragraphs(0, 3)
    menu = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul>"
    page = f"<body>{menu}<div><h1><a href=3>Ships</a></h1><p>{texts[0]}</p><p class='market-share'>{texts[1]}</p><p>{texts[2]}</p></div>"
    assert main_text(page).split("\n") == ["Ships", *texts]
    short = "<body><div><p>Only one line.</p></div><footer><p>All rights reserved, the owners of this site, since 1999.</p></footer>"
    assert main_text(short) == "Only one line."


def test_broken_pages_take_linear_time():
    start = time.process_time()
    for broken in ("<a ", "<! ", "<a \">\" ", "<div>", "</p>", "<!--", "<script>", "<p class='"):
        main_text(broken * (300_000 // len(broken)))
    assert main_text("<p>Text.</p><!-- never closed <b> more") == main_text("<p>Text.</p><script>x > y") == "Text."
    assert time.process_time() - start < 20


def test_page_table(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (None, "u", "<article><p>é</p></article>", 2)],
                                  "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract_pages(pages).collect()), key=repr) == [(1, None, "", 0), (None, "u", "é", 1)]


def test_digit_permutation_is_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(permute_digits(F.col("d"), "k")).distinct().count() == 1000


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["card 4111 1111 1111 1111.", "4111 1111 1111 1111", "4111111111111112", "on 1980-02-29, 3/4/1999 or 99/99/1999",
             "jo.doe@mail.example.com at 10.0.0.1", 'token = "0123456789abcdef0123456789abcdef"', "+1 (830) 555-5433", "plain 12.5%", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    got = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    card = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4})\.", got[0].text)[1]
    assert card == got[1].text != texts[1]
    number = spark.createDataFrame([(card.replace(" ", ""),)], "d string")
    assert number.select(check_sum(F.col("d")) % 10).first()[0] == 0
    assert [got[i].text for i in (2, 7, 8)] == [texts[i] for i in (2, 7, 8)]
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d, \d\d/\d\d/\d{4} or 99/99/1999", got[3].text) and got[3].n_replaced == 2
    assert "doe" not in got[4].text and "10.0.0.1" not in got[4].text and got[4].n_replaced == 2
    assert re.fullmatch('token = "[0-9a-f]{32}"', got[5].text) and got[5].text != texts[5]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[6].text)


def test_pseudonyms_cover_whole_values_in_every_spelling(spark):
    # All values are made up for the test.
    token, host = "aB3" * 3334, ".".join(["sub"] * 12)
    texts = [f"api_key={token}", f"write to jo@{host}.example.com.", "Password: hunter2!", "the password: never share it",
             "+1 830 555 5433", "+18305555433", "(830) 555-5433", "+49 30 12345678", "004930 12345678", "030 12345678"]
    got = [r.text for r in pseudonymise(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, i int"), "k").orderBy("i").collect()]
    assert re.fullmatch(r"api_key=[0-9a-f]{10002}", got[0])
    assert re.fullmatch(r"write to u[0-9a-f]{12}@mail\.invalid\.", got[1])
    assert re.fullmatch(r"Password: [0-9a-f]{8}", got[2]) and got[3] == texts[3]
    american, german = ({re.sub(r"\D", "", t)[-n:] for t in some} for some, n in ((got[4:7], 10), (got[7:], 10)))
    assert len(american) == len(german) == 1 and not american & {"8305555433"} and got[4].startswith("+1 ") and got[8].startswith("0049")
    numbers = spark.range(3000).select(F.format_string("%03d-%02d-%04d", F.col("id") % 665 + 1, F.col("id") % 99 + 1, F.col("id") + 1).alias("text"))
    new = [r.text for r in pseudonymise(numbers, "k").collect()]
    assert len(set(new)) == 3000 and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in new)


def test_pseudonyms_of_international_numbers(spark):
    # All numbers, accounts and secrets are made up or taken from public format examples.
    phones = ["+49 30 12345678", "+33 1 23 45 67 89", "+34 912 345 678", "+44 20 7946 0958", "06 12 34 56 78", "(030) 1234567", "+33 1\u00a023\u00a045\u00a067\u00a089", "0049 30 1234567"]
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "ES91 2100 0418 4502 0005 1332"]
    secrets = ["API_KEY=0123456789abcdef0123", "Password: 0123456789abcdef0123"]
    stay = ["DE88 3704 0044 0532 0130 00", "0.123456789012", "07:30 to 08:45"]
    values = phones + accounts + secrets + stay
    docs = spark.createDataFrame([(i, f"see {v} AND more") for i, v in enumerate(values)], "doc_id long, text string")
    got = [r.text[4:-9] for r in pseudonymise(docs, "k").orderBy("doc_id").collect()]
    changed = len(values) - len(stay)
    assert got[changed:] == stay and all(a != b for a, b in zip(got[:changed], values))
    assert [re.sub(r"\d", "0", v) for v in got[:11]] == [re.sub(r"\d", "0", v) for v in values[:11]]
    for account in got[8:11]:
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    both = spark.createDataFrame([("+49 30 12345678 1980-02-29",)], "text string")
    assert pseudonymise(both, "k").first().n_replaced == 2
