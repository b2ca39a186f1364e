"""Operators that read one text at a time, on small rows made for the test."""

import random

import pytest
import tiktoken

from sondeo.llm import bpe, crf, html_text, license_notices, licenses, toxicity


@pytest.fixture(scope="module")
def codec():
    with open(bpe.ranks_path(), "rb") as file:
        return bpe.BytePairCodec(file.read())


def test_ids_equal_the_reference_encoder(codec):
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(3)
    alphabets = ["ab", "aeiou st", "é中文ñß", "\n\t  ", "=-_*#'", "0123456789"]
    texts = ["", " ", "a" * 5000, "it's  fine\n\n", "  x", "😀🏽"]
    texts += ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_round_trip_of_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    got = {row.doc_id: row for row in bpe.round_trip(rows, bpe.ranks_path()).collect()}
    assert got[1].n_tokens == got[2].n_tokens == 0 and got[3].n_tokens == 2
    assert got[1].ids_sha256 == got[2].decoded_sha256
    encode, decode = bpe.encoder(spark, bpe.ranks_path()), bpe.decoder(spark, bpe.ranks_path())
    apart = rows.select("doc_id", encode("text").alias("ids")).select("doc_id", decode("ids").alias("bytes")).collect()
    assert {row.doc_id: bytes(row.bytes) for row in apart} == {1: b"", 2: b"", 3: b"a b"}


def test_main_text_leaves_out_the_surroundings():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Menu, more</a></nav>
      <div class="cookie-notice"><p>We use cookies, really</p></div>
      <article><h1>Title</h1><p>First &amp; <b>best,<br>words<p>Second  one<ul><li>a<li>b</ul></article>
      <div id="comments"><p>Nice, very nice, thanks</p></div><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "Title\nFirst & best, words\nSecond one\na\nb"
    assert html_text.main_text(None) == html_text.main_text("") == ""
    assert html_text.main_text("<div>" * 2000 + "deep") == "deep"


def test_wrappers_named_like_surroundings_keep_the_article():
    """Made-up pages whose whole text lies in an element that sounds like a sidebar or in a form."""
    body = "<p>First, a long enough paragraph of the article.</p><p>Second, one more of them.</p>"
    text = "First, a long enough paragraph of the article.\nSecond, one more of them."
    side = '<div class="sidebar"><p>Aside, really</p></div>'
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<div id="no-sidebar"><main>', "</main></div>"),
                       ("<form action=x><div>", "</div></form>"), ('<main><div class="has-sidebar">', "</div></main>")):
        assert html_text.main_text(f"<body>{start}{body}{end}{side}") == text
    replies = '<div id="comments">' + "<p>Nice, very, very, very, very nice</p>" * 20 + "</div>"
    assert html_text.main_text(f"<article>{body}</article>{replies}") == text
    assert html_text.main_text(f"<main>{body}{replies}</main>") == text


def test_sections_named_after_their_heading_stay():
    """Made-up pages with ids that a site generator takes from the headings."""
    text = "<p>First, a long enough paragraph of the article.</p>"
    page = f"""<main><h1 id="sharing">Sharing</h1>{text}<h2 id="related-work">Related work</h2><p>Others, too.</p>
      <section id="notification-settings"><h2>Notification settings</h2><p>Press <a href=x>here</a>, then there.</p></section>
      <section id="notificación-social"><h2>Notificación social</h2><p>Sí.</p></section>
      <div id="related-posts"><h2>Related posts</h2><ul><li><a href=y>Another</a></ul></div>
      <div id="newsletter"><p>Subscribe, please</p></div>
      <section id="login" class="sidebar"><h2>Login</h2><p>Aside</p></section>
      <div id="comments"><h2>Comments</h2><p>Nice, very nice</p></div></main>"""
    expected = ["Sharing", "First, a long enough paragraph of the article.", "Related work", "Others, too.",
                "Notification settings", "Press here, then there.", "Notificación social", "Sí."]
    assert html_text.main_text(page).split("\n") == expected
    assert html_text.main_text(page.replace("main>", "div>")).split("\n") == expected


def test_headings_and_short_paragraphs_beside_the_text_stay():
    long = "<p>" + "A long paragraph, with commas, of the article. " * 8 + "</p>"
    page = f"""<body><div><a href=x>Menu</a></div><div><h1>Title</h1><div>By me</div><div>{long * 6}</div><h2>Part</h2>
      <p>Short.</p><div>{long * 2}</div><p>The end.</p><h3>More to read</h3><ul><li><a href=y>Other</a></ul></div>"""
    lines = html_text.main_text(page).split("\n")
    assert [line for line in lines if len(line) < 80] == ["Title", "By me", "Part", "Short.", "The end."]
    assert len(lines) == 13


def test_edited_licence_is_found_and_others_are_not():
    index = licenses.TemplateIndex(tuple(licenses.NOTICES))
    edited = dict(licenses.NOTICES[3:4])["MIT"].replace("merge", "mingle")
    found = index.scan("words before " * 30 + edited + " words after" * 30)
    assert [match["license"] for match in found] == ["MIT"] and found[0]["contained"] < 1
    assert [match["license"] for match in index.scan("Licensed under CC BY-NC 4.0.")] == ["CC-BY-NC-4.0"]
    assert index.scan(None) == index.scan("") == index.scan("a licence to sing is all they wanted") == []


def test_common_licences_are_told_apart():
    known = license_notices.templates()
    index = licenses.TemplateIndex(tuple(known))
    for name, text in known:
        assert name in [match["license"] for match in index.scan(f"Some words before. {text} Some words after.")], name
    for text, name in (
            ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation, either version 3", "AGPL"),
            ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
            ("This is licensed under a Creative Commons Attribution-Share Alike 2.5 Spain License", "CC-BY-SA-2.5"),
            (dict(known)["GPL-2.0"], "GPL-2.0"), (dict(known[-15:])["LGPL-2.1"], "LGPL-2.1")):
        assert index.scan(text)[0]["license"] == name


def test_tagger_finds_planted_words_and_their_unseen_forms():
    """Invented words: 'grobb-' stands for insults in otherwise neutral texts."""
    rng = random.Random(5)
    neutral = [a + b for a in ("la", "mo", "ti", "re", "su") for b in ("den", "kor", "lis", "pan", "vek")]

    def text(bad):
        words = rng.choices(neutral, k=60)
        for _ in range(3 * bad):
            words.insert(rng.randrange(60), "grobb" + rng.choice(["er", "ig", "en", "ung", "isch"]))
        return " ".join(words)

    sample = [(i, int(i % 5 == 0), text(i % 5 == 0)) for i in range(200)]
    evidence = toxicity._Evidence(toxicity.learn(sample))
    texts = [text(True), text(False), "laden Grobbheit tikor", "", None]
    scores, spans = toxicity.tag(texts, evidence)
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5 and scores[3:] == [0.0, 0.0]
    assert [texts[2][start:end] for start, end in spans[2]] == ["Grobbheit"] and spans[3] == []
    assert crf.feature_slots("ab")[-1] == crf.FEATURE_SPACE
