"""Operators over whole tables, against brute force on small rows made for the test."""

import inspect
import random
from collections import Counter

import duckdb

from sondeo.llm import exact_dedup, mixing, near_dedup, quality, sharding, url_lists

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source=lambda i: "s"):
    return spark.createDataFrame([(i, text, "en", source(i), len(text or "")) for i, text in enumerate(texts)], SCHEMA)


def test_copies_within_and_across_batches(spark):
    texts = ["a b", "ab", "a  b", None, " \t", "c"]
    first = documents(spark, texts)
    index = exact_dedup.new_index(spark)
    got = exact_dedup.deduplicate(first, index).toPandas().sort_values("doc_id")
    con = duckdb.connect()
    con.register("documents", first.toPandas())
    expected = con.execute(exact_dedup.DOCUMENT_COPIES_SQL).df().sort_values("doc_id")
    assert got.values.tolist() == expected[got.columns.tolist()].values.tolist()
    later = exact_dedup.deduplicate(documents(spark, ["A", "c "]), index).toPandas().set_index("doc_id")
    assert later.kept.to_dict() == {0: True, 1: False} and later.keep_id[1] == 5


def test_shards_are_exact_and_complete(spark):
    rows = documents(spark, [None, ""] + ["x"] * 1001).repartition(7)
    got = sharding.shuffle_into_shards(rows, 8).toPandas()
    assert sorted(got.doc_id) == list(range(1003))
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard))) and len(shard) in (125, 126)
    assert sharding.shuffle_into_shards(rows.limit(0), 8).count() == 0


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = random.Random(1)
    counts = Counter(sharding.hypergeometric(rng, 3, 5, 4) for _ in range(20000))
    assert all(abs(counts[k] / 20000 - p) < 0.015 for k, p in enumerate([5 / 70, 30 / 70, 30 / 70, 5 / 70]))
    matrix = sharding.communication_matrix([10, 0, 7], [6, 6, 5], 1)
    assert [sum(row) for row in matrix] == [10, 0, 7] and [sum(column) for column in zip(*matrix)] == [6, 6, 5]


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = documents(spark, ["w " * rng.randint(1, 30) for _ in range(900)] + [None], lambda i: [None, "a", "b", "c"][i % 4])
    sized = rows.select("doc_id", "source", mixing.word_count(rows.text).alias("size"))
    got = mixing.copies_per_document(sized).toPandas()
    assert len(got) == 901 and got.copies.max() <= 2
    words = (got["size"] * got.copies).groupby(got.source.fillna("")).sum()
    targets = got.groupby(got.source.fillna("")).target.first()
    assert (abs(words / targets - 1) < 0.03).all() and abs(targets.sum() / got["size"].sum() - 1.5) < 1e-9
    assert mixing.mix(rows).count() == got.copies.sum()


def test_rows_with_null_and_repeated_ids_count_once_each(spark):
    texts = [f"text number {i} of its own" for i in range(6)]
    ids = [None, None, 1, 1, 1, 2]
    whole = list(zip(ids, texts)) + [(1, texts[2]), (1, texts[2]), (None, "same"), (None, "same"), (7, "same"), (None, "alone")]
    rows = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in whole], SCHEMA)
    expected = sorted([*texts, "same", "alone"])
    exact = exact_dedup.without_copies(rows, exact_dedup.new_index(spark)).collect()
    assert sorted(row.text for row in exact) == expected and [row.doc_id for row in exact if row.text == "same"] == [7]
    near = near_dedup.without_near_copies(rows).collect()
    assert sorted(row.text for row in near) == expected and [row.doc_id for row in near if row.text == "same"] == [7]
    taken = Counter(row.text for row in mixing.mix(rows).collect())
    had = Counter(text for _, text in whole)
    assert taken.keys() == had.keys() and all(had[text] <= taken[text] <= 2 * had[text] for text in had)


def test_lists_apply_as_of_the_fetch(spark):
    changes = spark.createDataFrame(
        [("spam", "bad.org", True, "2024-01-01"), ("spam", "bad.org", False, "2024-02-01"),
         ("spam", "bad.org", True, "2024-03-01"), ("ads", "ok.org/ads/", True, None), ("x", None, True, None),
         ("adult", "Case.org/Adult", True, None)],
        "list string, entry string, added boolean, dated string").selectExpr("list", "entry", "added", "timestamp(dated) dated")
    asked = [("http://a.Bad.org/x", "2024-01-01", True), ("http://bad.org", "2024-02-01", False),
             ("https://u@bad.org:8/", "2024-06-01", True), ("http://notbad.org/", "2024-06-01", False),
             ("http://ok.org/ads/1?q", "2020-01-01", True), ("http://ok.org/adsense", "2020-01-01", False),
             ("http://case.ORG/Adult/1", "2020-01-01", True), ("http://case.org/adult/1", "2020-01-01", False),
             (None, "2024-01-01", False), ("no url", None, False)]
    captures = spark.createDataFrame([(i, url, at) for i, (url, at, _) in enumerate(asked)],
                                     "id int, url string, at string").selectExpr("id", "url", "timestamp(at) fetched_at")
    got = {row.id: row.blocked for row in url_lists.filter_captures(captures, changes).collect()}
    assert got == {i: blocked for i, (_, _, blocked) in enumerate(asked)}


def test_statistics_and_outliers(spark):
    rng = random.Random(4)
    words = ["word", "other", "longer", "tiny", "sample", "texts", "make", "sense"]
    clean = [" ".join(f"{rng.choice(words)}{rng.randint(0, 99)}" for _ in range(80)) for _ in range(100)]
    odd = ["a b c a b c\nx\nx\n \n", None, " ".join(word + "###" for word in clean[0].split())]
    got = quality.judge(documents(spark, clean + odd)).toPandas().set_index("doc_id").sort_index()
    assert got.kept[:100].all() and not got.kept[100:].any()
    assert got.loc[100, ["n_words", "word_chars", "n_dup_lines", "n_repeat_words"]].tolist() == [8, 8, 1, 6]
    assert got.n_words[101] == 0 and got.n_symbols[102] == 240 and not got.base_failed[102]


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(6)
    base = [[f"w{rng.randint(0, 5000)}" for _ in range(200)] for _ in range(20)]
    texts = [" ".join(words) for words in base]
    for words in base[:10]:
        for edits in (1, 2, 3, 12):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(200)] = "edited"
            texts.append(" ".join(changed))
    texts += [texts[0], None, "", "two words", "Two  words!"]
    found = {row.doc_id: row.class_id for row in near_dedup.classes(documents(spark, texts)).collect()}
    sequences = [near_dedup.shingles(text) for text in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.aligned(sequences[i], sequences[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root))


def test_short_texts_always_meet(spark):
    """Pairs at a similarity of 0.8 and little more: a text of 8 to 28 words and the same with words added."""
    texts, expected = [], {}
    for i in range(210):
        words = [f"w{i}x{j}" for j in range(8 + i % 21)]
        added = [f"new{i}x{j}" for j in range((len(words) - 4) // 4)]
        expected |= {len(texts): len(texts), len(texts) + 1: len(texts)}
        texts += [" ".join(words), " ".join(words + added)]
    assert {row.doc_id: row.class_id for row in near_dedup.classes(documents(spark, texts)).collect()} == expected


def test_similarity_is_the_one_that_the_bands_are_made_for():
    for function in (near_dedup.classes, near_dedup.without_near_copies):
        assert list(inspect.signature(function).parameters) == ["documents"]


def test_blocks_join_what_one_centre_leaves_apart(spark, monkeypatch):
    """Variants of one text that lie around the threshold from each other, in blocks of a few texts."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 7)
    rng = random.Random(8)
    words = [f"w{rng.randint(0, 5000)}" for _ in range(150)]
    texts = []
    for i in range(90):
        changed = list(words)
        for place in rng.sample(range(150), 1 + i % 9):
            changed[place] = f"edited{i}"
        texts.append(" ".join(changed))
    found = {row.doc_id: row.class_id for row in near_dedup.classes(documents(spark, texts)).collect()}
    sequences = [near_dedup.shingles(text) for text in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.aligned(sequences[i], sequences[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 2
    assert found == dict(enumerate(root))
