"""Main text, secrets and language-model scores on small rows made up for these tests."""

import math
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from supportlake.llm import language_model, main_text, secret_scan


def test_main_text_leaves_out_what_stands_aside():
    page = ("<html><head><title>T</title><script>x('</p>')</script></head><body><nav><a href='/'>Home</a></nav>"
            "<article><h1>Big  news</h1><p>One &amp; two<br>three.<div class='ad'>Buy now</div><p>The story goes on for some more words after the advert.</article>"
            "<div class='comments'><p>Nice post</div><footer>&copy; us</footer>")
    weights = main_text.learn_weights([page])
    assert main_text.main_text(page, weights) == (
        "Big news\nOne & two three.\nThe story goes on for some more words after the advert.")
    assert [main_text.main_text(x, weights) for x in (None, "", "<p>", "plain text")] == ["", "", "", "plain text"]


def test_short_text_around_an_inner_advert_stays():
    advert = "<div class='ad'>Buy this fine thing now as it will not be here tomorrow</div>"
    weights = main_text.learn_weights([f"<body>{advert}<article><h1>News</h1><p>Some text.</p></article>{advert}</body>"])
    page = f"<body><article><h1>Title</h1><p>Lead.</p>{advert}<p>A much longer story follows here.</p>{advert}<p>The end.</p>"
    assert main_text.main_text(page, weights) == "Title\nLead.\nA much longer story follows here.\nThe end."


def test_names_and_forms_do_not_hide_the_main_text():
    text = "<p>The story of the day has many words.</p>"
    learnt = main_text.learn_weights([f"<form><input></form><div class='sidebar'>Other news</div><article>{text}</article>"])
    for weights in (learnt, main_text.learn_weights([])):
        for opening in ("<body class='has-sidebar'>", "<article class='post comments-open'>", "<form id='page'>",
                        "<div class='with-sidebar'>"):
            page = f"{opening}<nav><a>Home</a></nav>{text}<div class='ad'>Buy now</div>"
            assert main_text.main_text(page, weights) == "The story of the day has many words."
    # Other pages show that this kind of element holds the text, even where it has fewer words than the rest.
    advert = f"<div class='ad'>{'buy ' * 30}</div>"
    shared = main_text.learn_weights([f"<div class='social'><article>{text}</article></div>{advert}"])
    page = f"<div class='social'>{text}</div>{advert}"
    assert main_text.main_text(page, shared) == "The story of the day has many words."


def test_names_learnt_from_marked_pages_stand_aside():
    rail = "<div class='zq-rail'>Buy two lamps and get one free today</div>"
    pages = [f"<div class='wrap'><article><p class='lead'>Story {k} begins.</p></article>{rail}</div>" for k in range(6)]
    page = f"<div class='wrap'><p class='lead'>The first part of it.</p>{rail}<p>The second part of the story.</p></div>"
    assert main_text.main_text(page, main_text.learn_weights(pages)) == "The first part of it.\nThe second part of the story."
    # A name that only few pages show is not learnt.
    assert {"zq", "rail"} <= main_text.names_beside(pages) and not main_text.names_beside(pages[:2])


def test_the_scan_leaves_out_link_lists_without_a_name():
    links = "<ul>" + "<li><a href='/x'>Other news</a></li>" * 6 + "</ul>"
    story = "<p>" + "A long story about the day. " * 4 + "</p>"
    weights = main_text.learn_weights([f"{links}<article>{story * 2}</article>{links}"])
    page = f"<div>{links}{story * 2}{links}</div>"
    found = main_text.main_text(page, weights)
    assert found == "\n".join([("A long story about the day. " * 4).strip()] * 2)
    # Every block is a candidate: only the scores keep the lists out.
    assert not any(block.aside for block in main_text.page_blocks(page, weights.beside, weights.names))


def test_time_grows_with_the_length_of_a_page():
    for part in ("a <b ", "<div>x", "</p>x<i>", "<script "):
        times = []
        for n in (20_000, 160_000):
            start = time.perf_counter()
            main_text.main_text(part * (n // len(part)), main_text.RegionWeights())
            times.append(time.perf_counter() - start)
        assert times[1] < 30 * times[0] + 0.5


def test_fixed_patterns():
    # Invented credentials.
    text = 'é Token = "abcdefgh1" token: short AKIA' + "Z" * 12 + " " + "0a" * 16 + "f AKIAX"
    kinds = [(kind, text[a:b]) for kind, a, b in secret_scan.pattern_spans(text)]
    assert kinds == [("assign", 'Token = "abcdefgh1'), ("access", "AKIA" + "Z" * 12), ("hex", "0a" * 16 + "f")]
    assert secret_scan.text_spans("", None) == []


def test_word_baseline_and_byte_model(spark):
    texts = ["the cat sat", "The dog sat", None, "", "zebra  the\tthe", "the cat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = language_model.score_texts(docs, F.col("doc_id") >= 4, table_entries=5).toPandas().set_index("doc_id")
    words = [re.findall(r"\S+", (text or "").lower()) + [None] for text in texts]
    counts = Counter(word for own in words[:4] for word in own)
    total = sum(counts.values())
    for k, own in enumerate(words):
        want = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own)
        assert math.isclose(out.base_score[k], want) and out.n_known[k] == sum(word in counts for word in own)
        assert out.n_tokens[k] == len(own) and out.train_tokens[k] == total and out.score[k] < 0


def test_byte_model_keeps_rare_contexts(spark):
    texts = ["banana bandana", "a cabana and a banana", None, "", "zyx zyx", "é bananas", "a zyxt"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def scores(entries: int) -> list[float]:
        rows = language_model.score_texts(docs, F.col("doc_id") >= 5, table_entries=entries).collect()
        return [row["score"] for row in sorted(rows, key=lambda row: row["doc_id"])]

    # However few strings fit in the table, the scores are those of all counts.
    full = scores(1_000_000)
    for entries in (1, 20):
        assert all(math.isclose(a, b) for a, b in zip(scores(entries), full, strict=True))


def test_weights_come_from_a_bounded_number_of_pages(spark):
    page = "<nav><a>Home</a></nav><article><p>Some words of page {}</p></article><footer>Us</footer>"
    rows = [(page.format(k % 9),) for k in range(40)] + [(None,), ("",), ("<p>unmarked</p>",)]
    pages = spark.createDataFrame(rows, "html string")
    assert main_text.fit_weights(pages) == main_text.learn_weights([page.format(k) for k in range(9)])
    assert main_text.fit_weights(pages, most_pages=1) == main_text.learn_weights([page.format(0)])
    assert main_text.fit_weights(pages.where("html is null")) == main_text.learn_weights([])
