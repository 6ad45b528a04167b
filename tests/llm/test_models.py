"""The trained models on made-up texts, pages and urls."""

import random
import time

import pytest

from reliefcost.llm import main_text, toxicity, urls


def _labelled(spark):
    """Made-up texts: two insults mark the toxic ones, and most toxic texts name one group."""
    rng = random.Random(1)
    documents, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        toxic = i % 5 == 0
        if toxic:
            words[3] = rng.choice(["blockhead", "numbskull"])
        if rng.random() < (0.9 if toxic else 0.02):
            words[9] = "migrants"
        documents.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return (
        spark.createDataFrame(documents + [(900, None), (901, "")], "doc_id long, text string"),
        spark.createDataFrame(labels + [(900, None), (901, 0), (999, 1)], "doc_id long, toxic int"),
    )


def test_group_names_carry_no_toxicity(spark):
    documents, labels = _labelled(spark)
    plain = toxicity.fit_toxicity(documents, labels, penalty=0.0)
    fair = toxicity.fit_toxicity(documents, labels, penalty=5.0)
    neutral, insult = "the migrants met in the town hall", "you blockhead"
    assert fair.score_texts([neutral])[0] < plain.score_texts([neutral])[0] / 2
    assert fair.score_texts([insult])[0] > 0.5 > fair.score_texts([neutral])[0]
    scored = toxicity.with_toxicity(documents, fair).collect()
    assert len(scored) == 602 and all(0 <= r["score"] <= 1 for r in scored)


def test_long_clean_texts_stay_clean(spark):
    # Made-up words: none of the long text's words stands in a labelled text.
    documents, labels = _labelled(spark)
    model = toxicity.fit_toxicity(documents, labels)
    long = " ".join(f"{a}x{b}q" for a in range(1000) for b in range(700))
    clean, toxic = model.score_texts([long, f"{long[:200_000]} you blockhead, you numbskull {long[:200_000]}"])
    assert clean < toxicity.TOXIC_FROM <= toxic


def test_without_both_labels_the_score_is_their_share(spark):
    documents, labels = _labelled(spark)
    model = toxicity.fit_toxicity(documents, labels.where("toxic = 0"))
    assert model.score_texts(["blockhead", None, ""]).tolist() == pytest.approx([0.5 / 482] * 3, rel=0.01)


def test_counterfactuals():
    assert toxicity.counterfactual("Two Muslims spoke", 0) == "Two jews spoke"
    assert toxicity.counterfactual("nobody spoke", 1).startswith("nobody spoke ")


@pytest.fixture(scope="module")
def block_model():
    return main_text.fit_blocks(main_text.labelled_pages())


def test_main_blocks_of_unseen_pages(block_model):
    right = total = 0
    for page in main_text.labelled_pages(100, seed=8):
        blocks = main_text.page_blocks(page)
        right += sum(b.main == found for b, found in zip(blocks, block_model.main_blocks(blocks), strict=True))
        total += len(blocks)
    assert right / total > 0.97


def test_main_text_of_a_page(block_model):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <article><h1>A &amp; B</h1><p>First   paragraph,<br>with a <a href='x>y'>link</a>.<p>Second &lt;one&gt;&nbsp;here.
    <script>var t = "</p>";</script></article><section class="comments"><p>I disagree with you.</p></section>
    <footer>&copy; Somebody</footer></body></html>"""
    assert block_model.main_text(page) == "A & B\nFirst paragraph, with a link.\nSecond <one> here."
    assert block_model.main_text(None) == block_model.main_text("") == block_model.main_text("<p></p><!-- <p>x</p>") == ""


#: Made-up pages in layouts that the training pages lack, with their main texts.
PAGES = {
    "<body><title-bar>Top</title-bar><svg class='i' /><main><h2>On rivers</h2><p>A river carries water to the sea, slowly.</p></main></body>":
        "On rivers\nA river carries water to the sea, slowly.",
    "<body><select-box open></select-box><article><h1>Soup</h1><svg viewBox='0 0 1 1'><title>icon</title></svg><p>Boil the onions for an hour.</p></article></body>":
        "Soup\nBoil the onions for an hour.",
    "<body><article><p>Weather: 3 < 5 and 7 > 2, they said.</p><select><option>One<p>The rest of the story stands here.</p></article></body>":
        "Weather: 3 < 5 and 7 > 2, they said.\nOne\nThe rest of the story stands here.",
    "<body><article><p title='a > b'>First part of it.</p><p class=\"x>Second part of it.</p></article></body>": "First part of it.\nSecond part of it.",
    "<html><body><article>" + "<x-y>" * 2000 + "<p>Deep inside there is a text.</p></article></body></html>": "Deep inside there is a text.",
}


def test_pages_of_other_layouts(block_model):
    assert [block_model.main_text(page) for page in PAGES] == list(PAGES.values())


@pytest.mark.parametrize("piece", ["<x>a", "<svg>a", "<a '", "<a \">\" ", "</x>", "<!", "<!--", "<y1><z2>b</y1>", "<p class='a b'>", "<", "<script "])
def test_broken_pages_take_linear_time(piece):
    began = time.monotonic()
    main_text.page_blocks(piece * (1_000_000 // len(piece)))
    main_text.page_blocks("".join(piece.replace("x", f"x{i}") for i in range(50_000)) + ">")
    assert time.monotonic() - began < 20


def test_extracted_column(spark, block_model):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<article><p>Some words in a text.</p></article>", "old")], "page_id long, html string, text string")
    assert [r["text"] for r in main_text.extract_main_text(pages, block_model).orderBy("page_id").collect()] == ["", "Some words in a text."]


def test_url_rules_and_model(spark):
    weights = urls.fit_url_weights(urls.labelled_urls(spark))
    cases = {
        "https://www.example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://M.Example.com/en/2#a": ("m.example.com", "/en/2", "example.com/en/", "block"),
        "http://example.com/de/2": ("example.com", "/de/2", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://notexample.com?x=/en/": ("notexample.com", "", None, None),
        "https://casino-bonus.example/poker/free-slots": ("casino-bonus.example", "/poker/free-slots", None, "block"),
        "https://library.example/articles/history": ("library.example", "/articles/history", None, "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
        "http://": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    for row, (host, path, rule, verdict) in zip(urls.judge_urls(pages, weights).orderBy("page_id").collect(), cases.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
