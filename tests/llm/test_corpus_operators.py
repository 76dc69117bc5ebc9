"""Corpus operators against plain Python versions, on small tables with odd rows."""

import collections
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridflow.llm import context_model, line_cleaning, retrieval_packing, web_archive
from gridflow.llm.hash_ring import assign_shards
from gridflow.llm.line_cleaning import clean_lines
from gridflow.llm.near_duplicates import near_duplicates
from gridflow.llm.repeated_passages import _occur_twice, _occur_twice_in, remove_repeats
from gridflow.llm.retrieval_packing import pack_documents
from gridflow.llm.source_mixing import mix_sources, mixed_stream, word_count
from gridflow.llm.threshold_search import top_products
from gridflow.llm.token_files import ROWS, TokenFile, read_documents, write_token_files
from gridflow.llm.token_ids import TextEncoder, read_tokenizer
from tests.llm import brute

SCHEMA = "doc_id long, text string, source string, row string, block int, key int, learned string"


def made_up_docs(seed=1):
    """Invented texts: copies, near copies, a shared passage, a long text, and odd rows."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choices(vocabulary, k=n)).capitalize() + "."
    passage, base = text(60), text(200)
    texts = [text(rnd.randint(1, 120)) for _ in range(40)]
    texts += [f"{text(20)}\n{passage} {text(20)}" for _ in range(8)]
    for edits in range(1, 13):
        words = base.split(" ")
        for _ in range(edits // 2):
            words[rnd.randrange(len(words))] = text(1)
        texts.append(" ".join(words))
    texts += [base] * 5 + [None, None, "", "", "  \n\t", "one", "One", "a b c", "a  b\tc\n\n", text(9000), "x" * 300_000, "z " * 90]
    return [(i, t, rnd.choice(["s1", "s1", "s1", "s2", "s3", None]), "r", 7, 8, "l") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return {n: os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def test_repeated_passages(docs, rows, nothing):
    got = {r["row"]["doc_id"]: r for r in remove_repeats(docs).collect()}
    for doc_id, n_words, n_removed, _ in brute.without_repeats([r[:2] for r in rows], 35):
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"]) == (n_words, n_removed)
    kept = brute.without_repeats([(i, r["text"]) for i, r in got.items()], 10**9)
    assert [x[3] for x in sorted(kept)] == [x[3] for x in brute.without_repeats([r[:2] for r in rows], 35)]
    assert got[0]["text"] == rows[0][1] and got[0]["row"]["block"] == 7
    assert remove_repeats(nothing).count() == 0


def test_hashes_that_all_occur_twice_are_found_by_sorting():
    rng = np.random.default_rng(1)
    values = rng.permutation(np.repeat(rng.integers(0, 2**63, 500).astype(np.uint64), rng.integers(1, 4, 500)))
    often = collections.Counter(values.tolist())
    expected = [often[v] > 1 for v in values.tolist()]
    assert _occur_twice(values).tolist() == expected
    assert _occur_twice_in(np.sort(values), values).tolist() == expected
    assert not len(_occur_twice(values[:0]))


def test_repeated_rows_both_lose_the_passage(spark):
    text = " ".join(map(str, range(40)))
    out = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, "a b")], "doc_id long, text string"))
    assert sorted(r["n_removed"] for r in out.collect()) == [0, 40, 40]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, rows, percent):
    got = {r["doc_id"]: r for r in near_duplicates(docs, percent=percent).collect()}
    want = brute.components([r[:2] for r in rows], percent)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_near_duplicates_of_odd_rows(spark, nothing):
    text = "a b c d e f g"
    table = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text), (5, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates(table).collect())
    assert got == [(0, None, True), (4, 4, True), (4, 4, True), (5, 5, True), (9, 4, False)]
    assert near_duplicates(nothing).count() == 0


def test_line_cleaning(docs, rows, nothing):
    got = {r["doc_id"]: r for r in clean_lines(docs).collect()}
    for i, text, *_ in rows:
        words = brute.words(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        r = got[i]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert clean_lines(nothing).count() == 0


def test_lines_that_fail(spark):
    # made up: site furniture, shouting and clutter around ordinary prose
    good = "The river was low that year and the mill stood still until autumn."
    bad = ["Home | News | Sport | Weather", "BUY!! NOW!! CHEAP!! OFFER!!", "read more", "Please enable JavaScript to view this page.", good]
    table = spark.createDataFrame([(1, "\n".join([good, *bad])), (2, "\n".join([good, "", bad[0] * 9])), (3, good)], "doc_id int, text string")
    got = {r["doc_id"]: r for r in clean_lines(table).collect()}
    assert got[1]["text"] == good and got[1]["n_failed_lines"] == 5 and got[1]["n_dup_lines"] == 1
    assert [got[i]["kept"] for i in (1, 2, 3)] == [False, False, True]


def test_line_rules_hold_at_their_limits(monkeypatch):
    # made up: lines that just break a rule, and ones that just keep it
    fails = {
        "a b | c |": True, "a b | c d |": True, "a b c d | e f |.": False, "one | two/three.": True,
        "one/two three/four five/six seven eight.": False, "a\xa0b | c\x85d | e f.": True, "| |.": False,
        "so!! it!? ends now.": True, "so! ?it ends here now.": False, "a=b c+d e*f g%h i.": False, "x=+y z.": True,
        "one two three four": True, "one two three four five": False, "one two three four!": False, "jamais \x1c vu plus": True,
        "We and our friends use  cookies here.": False, "We and our friends USE COOKIES here.": True, "It REQUIRES JavaScript to run at all.": True,
    }
    assert {line: line_cleaning.line_fails(line) for line in fails} == fails
    text = "Ordinary prose is judged as a whole line, été\t日本 too.\n \x0b\nIt ends here, with a full stop."
    want = (text, 0, 0, 0, len("".join(brute.words(text))))
    monkeypatch.setattr(line_cleaning, "WORD", None)  # its words are not taken apart
    assert line_cleaning.clean_text(text) == want


def test_model_is_a_distribution():
    """After any context, the probabilities of all symbols sum to 1."""
    texts = pa.array(["abracadabra", "abba", "cab", ""])
    strings, _ = context_model.context_strings(texts)
    keys, counts = np.unique(strings, return_counts=True)
    short = context_model.add_up(keys & np.uint64((1 << 27) - 1), counts)
    trie = context_model.Trie(keys, counts, short)
    probes, _ = context_model.context_strings(pa.array(["abrazzz", "q", "cabra"]))
    for probe in probes:
        every = (probe & ~np.uint64(511)) | np.arange(257, dtype=np.uint64)
        assert math.isclose((10 ** trie.log10(every)).sum(), 1, rel_tol=1e-9)


def test_context_model_scores(docs, rows, nothing):
    learn = F.col("doc_id") % 3 != 0
    got = {r["row"]["doc_id"]: r for r in context_model.score_documents(docs, learn).collect()}
    counts = collections.Counter()
    for i, text, *_ in rows:
        if i % 3:
            counts.update([*brute.words(brute.lower(text)), None])
    n, v = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        tokens = [*brute.words(brute.lower(text)), None]
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    held_out = [r for i, r in got.items() if i % 3 == 0 and 20 < r["n_tokens"] < 5000]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert context_model.score_documents(nothing, learn).count() == 0
    alone = context_model.score_documents(docs.where("text = ''"), F.lit(False)).first()
    assert math.isclose(alone["score"], -math.log10(257), rel_tol=1e-6)


def test_encoder_equals_the_tokenizer(tokenizers, rows):
    odd = ["a  b", " a ", "a \n b", "a\n\n  b\t c", "it's  a don't", " x   y　z", "ñ <|endoftext|> é", "\r\n x", "1234 12 !?!", "   "]
    odd += ["a \u00a0 \u00a0 b", "a\u00a0 \u00a0b c", "x \t y\t z", " \u2003 a \u3000", "a \x85 b \n\n c"]
    texts = odd + [r[1] or "" for r in rows]
    for path in tokenizers.values():
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        got = TextEncoder(read_tokenizer(path), remembered=50).encode(texts, 3)
        for text, ids in zip(texts, got, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 3]


def test_token_files(spark, docs, rows, nothing, tokenizers, scratch):
    definition = read_tokenizer(tokenizers["word_bpe_49k.json"])
    files = write_token_files(docs, scratch, definition, 2, length=16)
    got = [tuple(r) for r in read_documents(spark, scratch).orderBy("doc_id").collect()]
    start, want = 0, []
    for i, ids in enumerate(TextEncoder(definition).encode([r[1] or "" for r in rows], 2)):
        want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert got == want
    first = files.orderBy("part").first()
    tokens = TokenFile(f"{scratch}/{first['name']}.arrow")
    last = (first["n_tokens"] - 1) // 16
    ids, mask = tokens.sequence(last)
    assert len(ids) == 16 and sum(mask.to_pylist()) == first["n_tokens"] - 16 * last
    assert all(len(b) == ROWS for b in tokens.batches[:-1])
    write_token_files(nothing, f"{scratch}-none", definition, 2)
    assert read_documents(spark, f"{scratch}-none").count() == 0


def test_packing(docs, rows, nothing, tokenizers):
    definition = read_tokenizer(tokenizers["byte_bpe_50k.json"])
    got = pack_documents(docs, definition, 1, length=64).collect()
    pieces = collections.defaultdict(list)
    for r in got:
        pieces[r["row"]["doc_id"]].append(r)
    for (i, *_), ids in zip(rows, TextEncoder(definition).encode([r[1] or "" for r in rows], 1), strict=True):
        own = sorted(pieces[i], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in own) == ids and {r["doc_tokens"] for r in own} == {len(ids) // 4}
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(sum(n for _, n in own) < 64 for own in sequences.values()) <= 1
    assert pack_documents(nothing, definition, 1).count() == 0


def test_packing_puts_related_texts_together(spark, tokenizers):
    topics = ["copper mine shaft ore", "violin sonata bow string", "harbour ferry tide anchor", "oven flour yeast crust"]
    rnd = random.Random(2)
    texts = [(i, " ".join(rnd.choices(topics[i % 4].split(), k=30))) for i in range(40)]
    packed = pack_documents(spark.createDataFrame(texts, "doc_id int, text string"), read_tokenizer(tokenizers["byte_bpe_50k.json"]), 1, length=160)
    order = [r["row"]["doc_id"] % 4 for r in packed.orderBy("sequence_id", "offset").collect()]
    assert sum(a == b for a, b in zip(order, order[1:])) > len(order) / 2


def test_neighbours_are_ranked_by_all_terms():
    docs = [np.arange(100), np.arange(60, 100), np.arange(3), np.arange(200, 300)]
    spread = np.full(300, 50)
    spread[:60] = 2  # the seed's most telling terms, of which the second document has none
    index = retrieval_packing.InvertedIndex(docs, retrieval_packing.Corpus(spread, 1000, 60.0))
    assert index.neighbours(0).tolist() == [0, 1, 2]
    assert index.neighbours(0, np.array([True, False, False, False]), few=0).tolist() == [1]


def test_packing_deals_related_texts_to_the_same_shard(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(retrieval_packing, "SHARD_BYTES", 8000)
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(3000)]
    texts = [" ".join(rnd.choices(words, k=40)) for _ in range(150)]
    table = spark.createDataFrame([*enumerate(texts * 2), *[(-1, "same row")] * 3000], "doc_id int, text string")
    packed = pack_documents(table, read_tokenizer(tokenizers["byte_bpe_50k.json"]), 1, length=256).collect()
    shards, sizes = collections.defaultdict(set), collections.Counter()
    for r in packed:
        shards[r["row"]["doc_id"]].add(r["sequence_id"] >> 32)
        sizes[r["sequence_id"] >> 32] += 4 * r["length"]
    assert len(sizes) > 10 and max(sizes.values()) < 2 * 8000
    assert sum(shards[i] == shards[i + 150] for i in range(150)) > 130


def test_threshold_search(spark):
    rnd = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rnd.normal(size=9).astype(np.float32)]) for i in range(300)]
    vectors += [(400, vectors[7][1]), (401, None), (402, []), (450, [1.0, None]), (500, [math.nan] * 9), (501, [math.inf] * 9), (None, [1.0] * 9)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in top_products(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors[:301]}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert not got
    assert top_products(table.limit(0), F.lit(True)).count() == 0
    few = top_products(table.where("vec_id < 3"), F.lit(True), 5).collect()
    assert sorted((r["query_id"], r["rank"]) for r in few) == [(i, k) for i in range(3) for k in (1, 2)]


def test_repeated_query_rows_are_answered_in_full(spark):
    vectors = [(i, [float(i), 1.0]) for i in range(1, 9)] + [(0, [1.0, 0.0])] * 3
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = sorted((r["rank"], r["vec_id"]) for r in top_products(table, F.col("vec_id") == 0, 5).collect())
    assert got == [(k, 9 - k) for k in range(1, 6) for _ in range(3)]


def test_hash_ring(spark, docs, rows, nothing):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    before, after = (
        {r["row"]["doc_id"]: r for r in assign_shards(many, n).collect()} for n in (16, 17)
    )
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in before.values():
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(sizes.values()) < 1.02 * min(sizes.values()) and len(sizes) == 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(before[i]["shard"] == after[i]["shard"] for i in before) > 0.7 * len(before)
    got = {r["row"]["doc_id"]: r for r in assign_shards(docs, 3).collect()}
    for i, text, *_ in rows:
        data = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    assert assign_shards(nothing, 3).count() == 0


def test_web_archive(spark, scratch):
    # made up: payloads that contain what looks like a record
    trap = web_archive.record(99, "http://trap", b"never written").decode()
    long = "é" * 800
    pages = [(1, "http://a b", long), (2, None, long), (5, "u", long), (3, "u", trap), (4, "u", trap * 9), (6, "u", None), (7, "u", None), (None, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    web_archive.write_archives(table, scratch)
    got = {r["page_id"]: r for r in web_archive.read_archives(spark, scratch).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        again = html == long and i != 5
        assert got[i]["record_type"] == ("revisit" if again else "response")
        assert got[i]["refers_to"] == (5 if again else None)
        assert got[i]["payload_bytes"] == len((html or "").encode())
        assert got[i]["html"] == (None if again else html or "")
    web_archive.write_archives(table.limit(0), f"{scratch}-none")
    assert web_archive.read_archives(spark, f"{scratch}-none").count() == 0


def test_web_archive_with_long_headers(spark, scratch):
    # made up: addresses longer than what is read at once, and a payload full of record starts
    pages = [(i, "u" * n, f"page {i}") for i, n in enumerate([5, 70_000, 300_000, 5, 65_400, 5])] + [(6, "u", "WARC/1.1\r\n" * 50_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    web_archive.write_archives(table, scratch)
    got = web_archive.read_archives(spark, scratch).select("page_id", "url", "html").collect()
    assert sorted(map(tuple, got)) == pages


def test_broken_chain_is_an_error():
    table = lambda at, after: pa.table({"name": ["f"] * len(at), "at": at, "next": after})
    assert web_archive._chain(table([90, 0, 10, 30], [-1, 30, 30, 90])).column("at").to_pylist() == [0, 30]
    for at, after in (([0, 90], [30, -1]), ([90], [-1])):
        with pytest.raises(ValueError, match="end"):
            web_archive._chain(table(at, after))


def test_only_reachable_records_count():
    at, after = np.array([0, 10, 30, 50, 70]), np.array([30, 70, 70, 60, 90])
    assert web_archive.reachable(at, after).tolist() == [True, False, True, False, True]
    assert web_archive.reachable(at[1:], after[1:]).tolist() == [False] * 4


def test_source_mixing(spark, docs, rows, nothing):
    rnd = random.Random(5)
    table = spark.createDataFrame(
        [(i, rnd.choices(["a", "b", "c", "d", None], [60, 5, 25, 5, 5])[0], rnd.randint(0, 30)) for i in range(5000)],
        "doc_id long, source string, words int",
    )
    mixed = mix_sources(table, F.col("words"), F.col("source"), F.col("doc_id"))
    got = mixed.collect()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, full = dict(weights), {}
    while True:  # share by weight; whoever is above three times its size stops there
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = [s for s in left if share[s] > 3 * sizes[s]]
        if not above:
            break
        for s in above:
            full[s] = 3 * sizes[s]
            del left[s]
    for s, want in (full | share | full).items():
        assert math.isclose(target[s], want, rel_tol=1e-9) and abs(taken[s] - want) <= 30
    again = mix_sources(table.repartition(7), F.col("words"), F.col("source"), F.col("doc_id"))
    key = lambda r: (r["row"]["doc_id"], r["copies"])
    assert sorted(map(key, got)) == sorted(map(key, again.collect()))
    stream = mixed_stream(mixed).select("finish").collect()
    assert len(stream) == sum(r["copies"] for r in got) and stream == sorted(stream)
    words = {r["doc_id"]: r["n"] for r in docs.select("doc_id", word_count("text").alias("n")).collect()}
    assert words == {r[0]: len(brute.words(r[1])) for r in rows}
    assert mix_sources(nothing, F.lit(1), F.col("source"), F.col("doc_id")).count() == 0
