"""The corpus operators against plain Python over small rows, odd ones included."""

from __future__ import annotations

import gzip
import os
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from sensorlake.llm import decontaminate, lines, mixing, quality, rows, sharding, simhash, substrings, tokens, urls, warc
from sensorlake.llm.components import connected_components
from sensorlake.session import configure, new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, judged string, gone_id long, row int"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: shared passages, copies, near copies, nulls, blanks and one long text."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "ÇA", "x|y", "A1"]
    some = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, line = some(45), "All rights reserved."
    long = some(3000)
    found = [some(60), some(20) + "\n" + passage, passage + "\t" + some(30), long, long + " end", long.replace("w1 ", "w2 ", 1)]
    found += [some(80), some(80).upper(), "one", "", None, " \n ", "a b c d e f g a b c d e f g " * 3, f"{line}\n{some(12)}\n{line}"]
    return found + [f"{some(15)}\n{line}\nOf {i}" for i in range(12)] + [found[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    configure(spark)
    rows = [(i, t, None if i == 3 else f"s{i % 13}", "own", i, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_simhash_links_match_all_pairs(docs, texts):
    prints = [simhash.fingerprint(t and t.encode()) for t in texts]
    for t, found in zip(texts, prints):
        words = WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert found == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert {k: r.component_id for k, r in by_id(simhash.near_duplicates(docs)).items()} == dict(enumerate(component))
    kept = simhash.drop_near_duplicates(docs.unionAll(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component)) and kept.columns == docs.columns


@pytest.mark.parametrize("spread, most", [(2, 1 << 20), (6, 1 << 20), (64, 1 << 20), (6, 40), (64, 3)])
def test_trie_join_finds_every_near_pair(spark, spread, most):
    draw = random.Random(spread)
    centre = draw.getrandbits(64)
    prints = {centre}
    while len(prints) < 500:  # dense around one value, or anywhere
        value = centre
        for bit in draw.sample(range(64), draw.randint(0, spread)):
            value ^= 1 << bit
        prints.add(value)
    prints = sorted(prints)
    component = list(range(len(prints)))
    changed = True
    while changed:
        new = [min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
        changed, component = new != component, new
    nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(prints)], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(nodes, 3, most)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == component


def test_one_large_block_is_walked_by_several_tasks(spark):
    draw = random.Random(8)
    prints = {(0xABCD << 48) | draw.getrandbits(48) for _ in range(3000)}  # all share their first 16 bits
    nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(sorted(prints))], "node long, fingerprint long")
    parts = list(simhash.subtrees(nodes, 3, most=100))
    sizes = [r["count"] for rows, _ in parts for r in rows.groupBy("turn", "top").count().collect()]
    assert len(parts) == 2 and max(sizes) <= 100
    tasks = parts[1][0].repartition(8, "turn", "top").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 4 * 3000


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(900, 901), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_contamination_matches_every_window(spark, docs, texts):
    letters = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: letters.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))
    some = words(texts[1])[30:55]
    items = {1: " ".join(some), 2: "; ".join(some[:10]).upper(), 3: "one", 4: "a b c d e f g", 5: None, 6: "...", 10: " ".join(some[4:13]),
             11: " ".join(some[3:8])}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = by_id(decontaminate.find_contamination(docs, table))
    for i, t in enumerate(texts):
        have, hit, ids = words(t), set(), set()
        for item, text in items.items():
            wanted = words(text)
            n = min(10, len(wanted))
            for a in range(len(wanted) - n + 1 if n else 0):
                for b in range(len(have) - n + 1):
                    if have[b : b + n] == wanted[a : a + n]:
                        hit.update(range(b, b + n))
                        ids.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(have), len(hit), sorted(ids))
    clean = decontaminate.drop_contaminated(docs, table)
    assert {r.doc_id for r in clean.collect()} == {i for i in found if not found[i].n_hit} and clean.columns == docs.columns


def test_quality_statistics_and_columns(docs, texts):
    found = by_id(quality.score_documents(docs, [0.0] * 16))
    for i, t in enumerate(texts):
        words, ls = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
        j = found[i].judged
        assert (j.n_words, j.word_chars, j.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")))
        assert (j.n_dup_lines, j.n_repeat_words) == (len(ls) - len(set(ls)), len(covered))
        assert j.kept == (len(words) >= 10 and 100 * len(covered) <= 20 * len(words))


def test_quality_verdicts_on_documents_not_trained_on(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    seen = labels.filter("doc_id % 2 = 0")
    table, least = quality.fit_likeness(docs, seen)
    judged = quality.score_documents(docs.select("doc_id", "text"), table, min_likeness=least).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rates = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("judged.kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.95 and rates[0] < 0.1


def test_quality_threshold_counts_every_labelled_document(spark):
    """Invented texts with more labels than a driver should list, against the costs of all cuts in numpy."""
    draw = random.Random(8)
    rows = [(i, " ".join(f"v{min(draw.randrange(300), draw.randrange(300 + 40 * (i % 3)))}" for _ in range(10)), int(i % 3 > 0), 0)
            for i in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table = [round(draw.gauss(0, 1), 4) for _ in range(256)]
    judged = quality.score_documents(docs, table).select("judged.likeness", "quality", "judged.base_failed").collect()
    score, good = np.array(sorted((r.likeness, r.quality) for r in judged if not r.base_failed)).T
    cuts, first = np.unique(score, return_index=True)
    lost, kept = np.append(0, np.cumsum(good))[first], np.cumsum((1 - good)[::-1])[::-1][first]
    best = int(np.argmin(lost / good.sum() + kept / (1 - good).sum()))
    assert quality.likeness_threshold(docs.select("doc_id", "text"), docs.drop("text"), table) == (cuts[max(0, best - 1)] + cuts[best]) / 2


def test_quality_trusts_every_good_document(spark):
    labels = spark.range(60_000).selectExpr("id doc_id", "1 quality", "if(id % 10 = 0, 1, null) toxic")
    assert quality.trusted_ids(labels).count() == 54_000


def test_labelled_documents_are_found_without_moving_the_others(spark):
    docs = spark.range(20_000).selectExpr("id * 7919 doc_id", "'text' text")
    listed = spark.range(0, 30_000, 20).selectExpr("int(id) * 7919 held_id", "id % 3 = 0 good")
    likely = rows.likely_among(docs, listed, "held_id")
    assert likely.columns == docs.columns and 1_000 <= likely.count() < 3_000
    assert rows.likely_among(docs, listed, "held_id", most_slots=64).count() >= 1_000
    for found in (rows.join_by_id(docs, listed, "held_id"), rows.join_by_id(docs, listed, "held_id", most_bytes=0)):
        assert sorted(r.doc_id for r in found.collect()) == [7919 * i for i in range(0, 20_000, 20)]


def test_quality_sees_the_order_of_common_words(spark):
    """Made-up texts: good ones count on from word to word, bad ones hold the same words shuffled."""
    draw, rows = random.Random(3), []
    for i in range(400):
        start = draw.randrange(50)
        words = [f"w{(start + k) % 50}" for k in range(50)]
        if i % 4 == 0:
            draw.shuffle(words)
        rows.append((i, " ".join(words), int(i % 4 > 0), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table, least = quality.fit_likeness(docs, docs.filter("doc_id < 200").drop("text"))
    judged = quality.score_documents(docs, table, min_likeness=least).filter("doc_id >= 200")
    assert all(r.judged.kept == bool(r.quality) for r in judged.collect())


def test_mix_reaches_its_targets(spark):
    configure(spark)
    sizes = {"a": 40, "b": 3000, "c": 900, None: 50, "empty": 0}
    rows = [(i, "w " * (n // 10), s) for s, n in sizes.items() for i in range(400)]
    docs = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).groupBy("source").agg(
        F.max("target").alias("target"), F.max("source_size").alias("present"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    found = {r.source: r for r in plan.collect()}
    assert sum(r.target for r in found.values()) == pytest.approx(1.5 * sum(r.present for r in found.values()))
    assert found["a"].target == 2 * found["a"].present and found["empty"].target == 0
    for r in found.values():
        assert r.target <= 2 * r.present and r.taken == pytest.approx(r.target, rel=0.15)
    copies = mixing.mixing_plan(docs).agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs).count() == copies


def test_every_source_comes_near_its_target(spark, sf001):
    docs = configure(spark).read.parquet(f"{sf001}/documents.parquet")
    plan = mixing.mixing_plan(docs).groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    rows = plan.collect()
    assert len(rows) == 20 and all(abs(r.taken - r.target) <= 0.05 * r.target for r in rows)


def test_shards_follow_from_the_id_alone(docs):
    sharded = sharding.assign_shards(docs.unionAll(docs), 5).collect()
    shards = {r.doc_id: r.shard for r in sharded}
    assert all(shards[r.doc_id] == r.shard for r in sharded) and set(shards.values()) == set(range(5))
    assert {r.doc_id: r.shard for r in sharding.shard_index(docs, 5).collect()} == shards


def test_jump_hash_moves_rows_only_to_the_new_shard(docs):
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 24), sharding.jump_hash(keys, 25)
    assert set(after[after != before]) == {24} and 0.03 < np.mean(after != before) < 0.05
    assert np.bincount(before).min() > 700
    index = sharding.shard_index(docs.unionAll(docs), 3).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in index if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("bits", [6, 29])  # a sketch that is full passes everything on
def test_repeated_passages_match_every_window(docs, texts, bits):
    words = [WORD.findall(t or "") for t in texts]
    seen: dict[tuple, int] = {}
    for w in words:
        for k in range(len(w) - 34):
            seen[tuple(w[k : k + 35])] = seen.get(tuple(w[k : k + 35]), 0) + 1
    found = by_id(substrings.remove_repeats(docs, sketch_bits=bits))
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)


def most_memory(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_counting_windows_takes_few_bytes_a_window():
    hashes, bits = np.random.default_rng(2).integers(0, 2**64, 1 << 20, np.uint64), substrings.SKETCH_BITS
    held = [[substrings._cells(hashes, row, bits)] for row in range(substrings.SKETCH_ROWS)]
    assert most_memory(lambda: substrings.pack_cells(held, bits)) < 16 * len(hashes)


def test_looking_up_windows_never_unpacks_the_whole_sketch():
    hashes, bits = np.random.default_rng(3).integers(0, 2**64, 1 << 20, np.uint64), substrings.SKETCH_BITS
    rows, pieces = range(substrings.SKETCH_ROWS), range(1 << bits - substrings.PIECE_BITS)
    none, full = (zstandard.compress(bytes([x]) * (1 << substrings.PIECE_BITS - 3)) for x in (0, 255))
    sketch = {(row, piece): full if piece % 2 else none for row in rows for piece in pieces}
    found = []
    assert most_memory(lambda: found.extend(substrings.maybe_repeated(hashes, sketch, bits))) < 64 << 20  # it has 128 MB
    odd = [(hashes >> np.uint64(32 * row + substrings.PIECE_BITS)) & np.uint64(1) == 1 for row in rows]
    assert found == np.flatnonzero(odd[0] & odd[1]).tolist()


def test_cutting_passages_holds_a_few_texts_at_once():
    text, n = (b"w" * 999 + b" ") * 100, 400
    spans = pa.array([[5 << 32 | 45]] * n, pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([text] * n), spans], ["doc_id", "text", "spans"])
    removed = []
    cut = lambda: removed.extend(x for b in substrings.cut_spans([batch]) for x in b.column(2).to_pylist())
    assert most_memory(cut) < n * len(text) / 2
    assert removed == [40] * n


def test_boilerplate_starts_at_the_exact_number_of_sites(spark):
    rows = [(100 * n + i, f"on {n} sites\nown {n} {i}", f"s{i % n}") for n in (9, 10, 11, 30) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    removed = {r.doc_id // 100: r.n_removed for r in lines.remove_boilerplate(docs, min_sites=10).collect()}
    assert removed == {9: 0, 10: 1, 11: 1, 30: 1}


def test_boilerplate_needs_many_sites(docs, texts):
    found = by_id(lines.remove_boilerplate(docs))
    for i, t in enumerate(texts):
        kept = t and "\n".join(x for x in t.split("\n") if x != "All rights reserved.")
        assert found[i].text == kept and found[i].n_removed == (t or "").split("\n").count("All rights reserved.")


def test_tokens_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    model = Tokenizer.from_str(definition)
    for t in ["a  b", "a   b", " a \n b  ", "x\n \ny", "end ", "end  ", "<|endoftext|> a", "  a"]:
        assert np.frombuffer(tokens.encode(t, definition), "<u4").tolist() == model.encode(t, add_special_tokens=False).ids
    path = new_run_dir(spark, "tokens_test")
    tokens.write_tokens(docs, path, definition)
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert {r.doc_id: r.tokens for r in tokens.read_tokens(spark, path).collect()} == ids
    at = 0
    for r in tokens.token_index(spark, path).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes()))
        at += r.n_tokens


def test_tokens_of_mixed_scripts_and_signs():
    """Random texts, made up to mix letters, signs and white space of every kind."""
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    model, draw = Tokenizer.from_str(definition), random.Random(5)
    signs = [*"aBéßЖ中α ɏɐǅ19½².,'_-\n\t\r\x00\x1c\x85\xa0\u2003\u0301", " ", " ", "🙂", "<|", "'s", "'ll", "don't"]
    for text in ("".join(draw.choices(signs, k=draw.randrange(14))) for _ in range(20_000)):
        assert np.frombuffer(tokens.encode(text, definition), "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_follows_it():
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    known = tokens._load(definition)
    known.clear()
    tokens.encode("".join(f" {word}{sign}" for word in ("river", "été", "дом") for sign in ".,;:!?"), definition)
    assert len(known) == 3 + 6


def test_texts_encoded_together_look_up_each_part_once(monkeypatch):
    """Random texts, made up to mix letters, signs and white space of every kind, and more parts than are remembered."""
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    model, known, draw, asked = Tokenizer.from_str(definition), tokens._load(definition), random.Random(6), []
    look_up = known.look_up
    monkeypatch.setattr(known, "look_up", lambda parts: asked.append(parts) or look_up(parts))
    monkeypatch.setattr(tokens, "KNOWN_PARTS", 3000)
    signs = [*"aBéßЖ中α ɏɐǅ19½²×÷ķ.,'_-\n\t\r\x00\x1c\x85\xa0\u2003\u0301", " ", " ", "🙂", "'s", "'ll", "don't"]
    for more in ([], [], ["<|", "<|endoftext|>"]):
        texts = ["".join(draw.choices(signs + more, k=draw.randrange(14))) for _ in range(3000)] + ["The river, the river. "] * 500
        ends, ids = tokens.encode_all([t.encode() for t in texts], definition)
        assert [part.tolist() for part in np.split(ids, ends[:-1])] == [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) == 3 and all(len(parts) == len(set(parts)) for parts in asked)


def test_urls():
    rules = urls.HOST_RULES
    assert urls.split_url("http://A.Example.NET/En/?q#x") == ("a.example.net", "/En/")
    assert urls.split_url("http://a.org?x=/b") == ("a.org", "") and urls.split_url(None) == urls.split_url("a/b") == ("", "")
    cases = {("a.example.net", "/en/1"): "example.net/en/", ("example.net", "/fr/"): "net/", ("x.org", "/fr/a"): "org/fr/",
             ("badexample.com", "/de/1"): None, ("x.net", ""): None}
    assert {k: urls.matching_rule(*k, rules) for k in cases} == cases
    count = urls.count_terms
    assert count("slots-bets.com/slots/nude") == (0, 2) and count("bet.com/nude") == (0, 1)
    assert count("freedom.com/bets2") == (0, 0) and count("CASINO.com") == (1, 0)


def test_urls_are_searched_as_a_whole(spark):
    """Made-up addresses."""
    found = {"http://www.spam-farm.example.com/en/1": "block", "http://a.com/?q=free%20casino": "block", "http://a.com/#xxx": "block",
             "porn.example.com/1": "block", "http://a.com/en/?page=2&ref=x#top": "allow", "http://a.com/?q=free": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    judged = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert [judged[i].verdict for i in range(len(found))] == list(found.values())
    assert (judged[1].host, judged[1].path) == ("a.com", "/") and (judged[3].host, judged[3].path) == ("", "")


def test_pages_round_trip_through_archives(spark):
    configure(spark)
    pages = [(3, "http://a/b c", "été\r\n\r\nWARC/1.1"), (1, None, "same"), (2, "http://b", "same"), (5, "http://c", None), (4, "http://d", "")]
    path = new_run_dir(spark, "warc_test")
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    first = {1: None, 2: 1, 3: None, 4: None, 5: 4}
    for page, url, html in pages:
        r, payload = found[page], (html or "").encode()
        assert (r.refers_to, r.payload_bytes, r.url) == (first[page], len(payload), url)
        assert r.payload == (payload if first[page] is None else None)
    again = warc.read_pages(spark, path, payload=False).filter("record_type = 'revisit'").collect()
    assert {r.page_id for r in again} == {2, 5}
    assert any(gzip.open(f).read(8) == b"WARC/1.1" for f in Path(path.removeprefix("file:")).glob("*.gz"))


def test_plain_archives_and_pushed_filters(spark, tmp_path):
    from pyspark.sql.datasource import EqualTo, In, StringStartsWith

    configure(spark)
    records = [warc.format_record(f"urn:page:{i}", f"http://{'ab'[i % 2]}/{i}", None, b"x" * i) for i in range(6)]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    read = warc.read_pages(spark, f"file://{tmp_path}")
    assert {r.page_id: r.payload for r in read.collect()} == {i: b"x" * i for i in range(6)}
    assert {r.page_id for r in read.filter("url like 'http://b%' and record_type = 'response'").collect()} == {1, 3, 5}
    reader = warc.WarcReader({"path": f"file://{tmp_path}"})
    taken = [EqualTo(("record_type",), "response"), In(("target_uri",), ("http://b/1", "http://a/2")), StringStartsWith(("target_uri",), "http://b")]
    left = [EqualTo(("payload_bytes",), 3), EqualTo(("payload_digest",), "x")]
    assert list(reader.pushFilters(taken + left)) == left  # Spark itself applies only what is left
    assert [r["record_id"] for b in reader.read(reader.partitions()[0]) for r in b.to_pylist()] == ["urn:page:1"]


def test_damaged_payload_shows_in_length_and_digest(spark, tmp_path):
    """A made-up record whose stored payload was changed on purpose."""
    configure(spark)
    record = warc.format_record("urn:page:1", "http://a", None, b"as written")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record.replace(b"as written", b"as damaged")))
    path = f"file://{tmp_path}"
    read = warc.read_pages(spark, path).drop("payload").first()
    assert (read.payload_bytes, read.payload_digest) == (10, warc.payload_digest(b"as damaged"))
    assert warc.read_pages(spark, path, payload=False).first().payload_digest == warc.payload_digest(b"as written")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    for found in (simhash.near_duplicates(none), decontaminate.find_contamination(none, items), mixing.mixing_plan(none),
                  substrings.remove_repeats(none), lines.remove_boilerplate(none), sharding.shard_index(none),
                  quality.score_documents(none, [0.0] * 16), urls.judge_urls(spark.createDataFrame([], "page_id long, url string"))):
        assert found.count() == 0
    folder = new_run_dir(spark, "empty")
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{folder}/warc")
    assert warc.read_pages(spark, f"{folder}/warc").count() == 0
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    tokens.write_tokens(none, f"{folder}/tokens", definition)
    assert tokens.token_index(spark, f"{folder}/tokens").count() == 0
