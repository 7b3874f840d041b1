"""Operators against brute-force versions and exact round trips, on rows made
up for the tests, odd ones included."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlake.llm import decontaminate, jobs, language, lines, pseudonyms, quality, sharding, simhash, toxicity, warc
from feedlake.llm.bpe import BytePairCoder, Codec
from feedlake.llm.edits import banded_match, best_match, match_start, within

WORDS = "river stone amber quiet lantern meadow copper signal winter harbor velvet timber orchid falcon ember canyon".split()
#: Ids may repeat or be null, texts may be null, empty or blank; further
#: columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, doc string, row int, line string, score double"
ODD = ["", " \n\t ", None, "a", "\n\n", "...", "<|endoftext|>", "ü" * 50]


def prose(seed: int, words: int = 60, lines_: int = 4) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS) + rng.choice("abcdefg") for _ in range(words // lines_)) for _ in range(lines_))


def table(spark, texts, ids=None, source="s"):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, source, "x", 1, None, 0.5) for i, t in zip(ids, texts)], SCHEMA)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        i = rng.randrange(max(1, len(text)))
        text = rng.choice([text[:i] + text[i + 1:], text[:i] + "q" + text[i:], text[:i] + "z" + text[i + 1:]])
    return text


def test_edit_distances():
    rng = random.Random(3)
    for _ in range(400):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 14)))
        b = edited(a, rng.randrange(4), rng) if a else "ab"
        for limit in range(4):
            assert within(a, b, limit) == (distance(a, b) <= limit), (a, b, limit)
        if a:
            parts = [b[i:j] for i in range(len(b) + 1) for j in range(i, len(b) + 1)]
            least = min(distance(a, p) for p in parts)
            assert best_match(a, b)[0] == least
            end = min(j for j in range(len(b) + 1) for i in range(j + 1) if distance(a, b[i:j]) == least)
            start = max(i for i in range(end + 1) if distance(a, b[i:end]) == least)
            width = len(a) + len(b) + 1
            assert banded_match(a, b, -len(a), width, len(a)) == (least, end), (a, b)
            assert match_start(a, b, end, least) == start, (a, b)
            assert least == 0 or banded_match(a, b, -len(a), width, least - 1) is None


def test_quality_measures_match_plain_counts(spark):
    texts = ODD + [prose(1), prose(2) + "\n" + prose(2), "a b c d e f g h a b c d e f g h a", "# * $ %\nx\nx\n\nx y\x1cz"]
    found = {r.doc.id: r for r in quality.judged(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        own = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(own) - len(set(own)), len(repeated)), t
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_common_lines_are_removed_per_host(spark):
    notice = "Subscribe to our letter and accept the terms of use to read on."
    docs = table(spark, [prose(i) + "\n" + notice for i in range(12)] + ["\n".join([notice] * 9)] + [prose(99)] * 30)
    other = table(spark, [prose(500) + "\n" + notice], [500], "t")
    kept = quality.apply_quality_rules(docs.unionByName(other), max_documents=10).collect()
    texts = {r.doc_id: r.text for r in kept}
    assert all(notice not in texts[i] and texts[i] == prose(i) for i in range(12))
    assert 12 not in texts and notice in texts[500]
    assert all(texts[i] == prose(99) for i in range(13, 43))  # copies of one text aren't common lines
    assert kept[0].__fields__ == docs.columns


def test_line_dedup_finds_every_close_line(spark):
    rng = random.Random(5)
    base = [prose(i, 9, 1)[:rng.randrange(32, 60)].strip() + "k" for i in range(25)]
    all_lines = base + [edited(rng.choice(base), rng.randrange(4), rng) for _ in range(60)] + base[:5]
    normal = [x.lower() for x in all_lines]
    docs = table(spark, all_lines)
    groups = {}
    for r in lines.lines_to_compare(docs, "text", 30, 2).collect():
        groups.setdefault(r.line, set()).add(r.group)
    for a, b in itertools.combinations(set(normal), 2):
        if min(len(a), len(b)) >= 30 and distance(a, b) <= 2:
            assert groups[lines.line_hash(a)] & groups[lines.line_hash(b)], (a, b)
    copies = {r.doc.id for r in lines.repeated_lines(docs).collect()}
    expected = {i for i, x in enumerate(normal) if len(x) >= 30 and any(
        len(y) >= 30 and distance(x, y) <= 2 for y in normal[:i])}
    assert copies == expected


def test_line_dedup_keeps_first_and_unlike_lines(spark):
    shared = "This very line stands in several documents of the corpus."
    docs = table(spark, ODD + [prose(1) + "\n" + shared, shared, "Short.", "Short.", prose(2) + "\n" + shared.upper() + "!"])
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    n = len(ODD)
    assert kept == dict(enumerate(ODD)) | {n: prose(1) + "\n" + shared, n + 2: "Short.", n + 4: prose(2)}


def numbered_lines() -> list[str]:
    rng = random.Random(11)
    near = [f"your parcel number {rng.randrange(10**5):05} has left our depot today." for _ in range(1200)]
    return near + [f"parcel {rng.randrange(10**12):012} was sent from the depot on the hill." for _ in range(300)]


def test_lines_that_differ_in_a_number(spark):
    all_lines = numbered_lines()
    copies = {r.doc.id for r in lines.repeated_lines(table(spark, all_lines)).collect()}
    assert copies == {i for i, x in enumerate(all_lines) if any(within(x, y, 2) for y in all_lines[:i])}


@pytest.mark.parametrize("batch", [7, 100_000])
def test_large_entries_lose_no_pair(monkeypatch, batch):
    monkeypatch.setattr(lines, "SIFTED", 5)
    monkeypatch.setattr(lines, "LARGE", 20)
    monkeypatch.setattr(lines, "COMPARED", 8)
    monkeypatch.setattr(lines, "AGAINST", 16)
    texts = numbered_lines()[1100:1300]
    entries = pa.Table.from_batches(lines._emit_entries([pa.RecordBatch.from_pydict({"text": texts})], 30, 2))
    entries = entries.sort_by([("entry", "ascending"), ("line", "ascending"), ("indexed", "descending")])
    met = pa.Table.from_batches(lines._meet(entries.to_batches(max_chunksize=batch), 4)).to_pylist()
    groups = {lines.line_hash(x): set() for x in texts}
    for r in met:
        groups[r["line"]].add(r["group"])
    for a, b in itertools.combinations(set(texts), 2):
        assert not within(a, b, 2) or groups[lines.line_hash(a)] & groups[lines.line_hash(b)], (a, b)
    assert len(met) < 5 * len(entries)
    expected = [any(within(x, y, 2) for y in texts[:i]) for i, x in enumerate(texts)]
    assert lines.edited_copies(texts, 2).tolist() == expected


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_whole_text_encoding(spark, tokenizer_path):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(7)
    pieces = ["'s", "'re", "'", "don't", "!!'s", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "é", "à la", "ñ", "漢字", "🙂", "é",
              "12", "x1'll", "<|endoftext|>", "<|", "|>", "...", "\r\n", "the", "The", "%%%", "​", "ſ", "'S"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(3000)] + [t for t in ODD if t] + [prose(1)]
    with open(tokenizer_path, encoding="utf-8") as f:
        codec = Codec(f.read())
    for t in texts:
        ids = plain.encode(t, add_special_tokens=False).ids
        assert codec.encode(t).tolist() == ids, repr(t)
        assert codec.decode(np.array(ids)) == plain.decode(ids, skip_special_tokens=False) == t
        assert codec.decode(np.array(ids[1:], dtype=int)) == plain.decode(ids[1:], skip_special_tokens=False)
    coder = BytePairCoder(spark, tokenizer_path)
    rows = table(spark, texts[:50] + [None, ""]).select("text", coder.encode(F.col("text")).alias("ids")).select("*", coder.decode(F.col("ids")).alias("back"))
    assert all(r.back == (r.text or "") for r in rows.collect())


def test_language_prediction(spark):
    kinds = {"aa": "river stone amber quiet lantern meadow".split(), "bb": "fluss stein ruhig laterne wiese kupfer".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(kinds[k]) for _ in range(30)), k) for i in range(60) for k in kinds]
    docs = spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "id int, text string, lang string")
    dictionaries = language.language_dictionaries(docs)
    assert set(dictionaries) == {"aa", "bb"}
    asked = spark.createDataFrame([("amber lantern river",), ("laterne wiese ruhig stein",), ("12 !",), ("",), (None,)], "text string")
    found = [r.p for r in asked.select(language.predicted_language(F.col("text"), dictionaries, asked).alias("p")).collect()]
    assert [p.lang for p in found] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= p.score <= 1 for p in found)
    assert language.language_dictionaries(docs.limit(0)) == {}


def test_dictionaries_come_from_whole_texts(spark):
    texts = [" ".join(["opening"] * 100 + [f"{prose(i, 400, 1)}", "ending"]) for i in range(40)]
    docs = spark.createDataFrame([(t, "aa", "x", 0) for t in texts * 2], "text string, lang string, ord string, rank int")
    found = language.language_dictionaries(docs, dictionary_bytes=50_000)["aa"]
    assert len(found) == 50_000 and found.count(b"ending") >= 5
    whole = language.language_dictionaries(docs.limit(1), dictionary_bytes=50_000)["aa"]
    assert len(whole) > 0.95 * len(texts[0]) - 700  # repeated passages count once


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for i in range(12):
        words = prose(i, 300, 1).split()
        texts.append(" ".join(words))
        for _ in range(8):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                least[a] = least[b] = min(least[a], least[b])
    docs = table(spark, texts)
    found = {r.doc.id: r for r in simhash.near_copy_groups(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == dict(enumerate(prints))
    assert {i: r.first.id for i, r in found.items()} == dict(enumerate(least))
    kept = [r.doc_id for r in simhash.drop_near_copies(docs.unionByName(docs)).collect()]
    assert sorted(kept) == sorted(set(least))


@pytest.mark.parametrize("max_bits, segments, compared", [(1, 2, 64), (2, 2, 64), (2, 2, 1), (1, 2, 1), (2, 3, 2), (2, 4, 64), (2, 5, 1), (2, 8, 64)])
def test_close_fingerprints_connect_all_links(spark, monkeypatch, max_bits, segments, compared):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    rng = random.Random(4)
    values = {0, -1, -(1 << 63)}
    for _ in range(40):
        v = rng.getrandbits(64) - (1 << 63)
        values |= {v, v ^ 1 << rng.randrange(63), v ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63)}
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits, segments).collect()
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        assert 0 < ((r.a ^ r.b) % 2**64).bit_count() <= max_bits
        root[find(r.a)] = find(r.b)
    for a, b in itertools.combinations(values, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_bits:
            assert find(a) == find(b)


def test_fingerprint_lookups_are_not_broadcast(spark, small_broadcasts):
    prints = spark.range(200_000).select(F.xxhash64("id").alias("fingerprint"))
    close = prints.limit(10).select(F.col("fingerprint").bitwiseXOR(F.lit(5)).alias("fingerprint"))
    assert simhash.close_fingerprints(prints.unionByName(close), 2).count() == 10


def test_near_copies_of_many_documents_are_dropped_without_large_broadcasts(spark, small_broadcasts):
    ids = spark.range(60_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    copies = ids.limit(50).select(F.col("doc_id") + 1_000_000, "text")
    assert simhash.drop_near_copies(ids.union(copies)).count() == 60_000


def test_near_copies_send_no_table_with_a_row_for_each_document(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "3m")
    try:
        assert simhash.near_copy_groups(docs).where("doc = first").count() == 60_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_archives_round_trip(spark, tmp_path):
    pages = ["<p>été</p>" * 9000, "x", None, "", "WARC/1.1\r\n\r\nWARC-Type: x\r\n\r\n", "<p>été</p>" * 9000, "x", "x" * 16384, "0\r\n\r\n"]
    rows = [(i, "http://a.example/ü b\n", html, "c") for i, html in enumerate(pages)] + [(50, None, "lone", None)]
    path = f"{tmp_path}/warc"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, record_id string").repartition(3), path)
    found = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    full = {i: (html or "").encode() for i, _, html, _ in rows}
    for i, r in found.items():
        original = max(j for j in full if full[j] == full[i])
        assert (r.type, r.payload_length) == ("response" if original == i else "revisit", len(full[i]))
        assert r.digest == base64.b32encode(hashlib.sha1(full[i]).digest()).decode()
        assert bytes(r.payload) == (full[i] if original == i else b"")
        assert original == i or r.refers_to.startswith(f"<urn:page:{original}:")


def test_archives_of_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "u", "same" * 9000)] * 2 + [(None, "u", "lone")] * 2
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/a")
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 4
    warc.write_archives(frame.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


def test_archives_of_others(spark, tmp_path):
    # Each record is a gzip member of its own; blocks end in all kinds of line breaks.
    blocks = [b"", b"\r\n", b"\r\n\r\n", b"a\r\n\r\n\r\n", b"\xff\x00\r\r\n\n", bytes(range(256)) * 9000, b"\r\n\r\nWARC/1.1\r\n\r\n", b"end\r"]
    heads = [f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(b)}\r\n\r\n".encode() for i, b in enumerate(blocks)]
    members = [gzip.compress(h + b + b"\r\n\r\n") for h, b in zip(heads, blocks)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc.gz").write_bytes(members[2])
    for order in (range(8), reversed(range(8))):
        stream = b"".join(heads[i] + blocks[i] + b"\r\n\r\n" for i in order)
        runs = stream.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n")
        assert {r[0]: r[-1] for r in warc.parse_records(runs)} == {f"<{i}>": b for i, b in enumerate(blocks)}
    assert sorted(r.record_id for r in warc.read_archives(spark, str(tmp_path)).select("record_id").collect()) == sorted([f"<{i}>" for i in range(8)] + ["<2>"])
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse_records([heads[5][:-4], blocks[5][:-1]]))


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["Card 4227025300029028, again 4227 0253 0002 9028.", "pay 4227025300029028", "no card: 4227025300029027", "Call +1 (586) 555-8430 or (586) 555-8430",
             "born 1984-02-29, or 29.02.1984 or 2/29/1984; never 1983-02-29", "from 49.242.246.194 not 49.242.246.394", "Mail Ab.42@mail7.example.com now",
             "ssn 123-45-6789", "version 2.0.1, year 2024", "", None]
    found = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "k").orderBy("doc_id").collect()]
    one, two = re.findall(r"[\d ]{16,19}(?=[,.])", found[0])
    assert one.strip() == two.replace(" ", "") == found[1][4:] != "4227025300029028" and luhn(one.strip())
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", two.strip())
    assert found[2] == texts[2] and found[8:] == texts[8:]
    a, b = re.findall(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", found[3])
    assert a == b != "(586) 555-8430" and found[3].startswith("Call +1 (")
    y, m, d = re.search(r"born (\d{4})-(\d\d)-(\d\d)", found[4]).groups()
    assert f"{d}.{m}.{y}" in found[4] and f"{m}/{d}/{y}" in found[4] and (y, m, d) != ("1984", "02", "29") and "1983-02-29" in found[4]
    assert "49.242.246.194" not in found[5] and found[5].endswith("49.242.246.394")
    assert re.fullmatch(r"Mail [A-Z][a-z]\.\d\d@mail7\.example\.com now", found[6]) and found[6] != texts[6]
    assert re.fullmatch(r"ssn \d{3}-\d\d-\d{4}", found[7]) and found[7] != texts[7]


def test_permutation_has_no_collisions(spark):
    rows = spark.range(0, 97 * 11).select(F.array(F.floor(F.col("id") / 11).cast("int"), (F.col("id") % 11).cast("int")).alias("s"))
    mixed = rows.select(pseudonyms.permuted(F.col("s"), F.array(F.lit(97), F.lit(11)), "k", F.lit("t")).alias("m"))
    assert mixed.distinct().count() == 97 * 11


def test_benchmark_passages(spark):
    rng = random.Random(8)
    items = [prose(1000 + i, 30, 2) for i in range(20)]
    texts = [prose(i) + " " + items[i % 20].upper().replace("\n", "  ") + " " + prose(i + 50) for i in range(20)]
    texts += [prose(i) + edited(items[i], len(items[i]) // 12, rng) + prose(i + 70) for i in range(20)]
    texts += [prose(i + 200) for i in range(40)] + ODD
    docs = table(spark, texts)
    bench = spark.createDataFrame([*enumerate(items), (77, None), (78, "tiny"), (3, items[3])], "item_id int, text string")
    found = {(r.doc.id, r.item) for r in decontaminate.benchmark_passages(docs, bench).collect()}
    assert found == {(i, i % 20) for i in range(40)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == set(range(40, len(texts)))
    assert decontaminate.benchmark_passages(docs, bench.limit(0)).count() == 0


def test_places_of_passages_match_brute_force():
    rng = random.Random(9)
    for turn in range(60):
        item = " ".join(rng.choice(["a", "b", "aaaaaaaaaaaaaaaa", *WORDS]) for _ in range(9))[:70]
        if len(item) < 40:
            continue
        k = len(item) // 10
        text = prose(turn, 8, 1) + " " + edited(item, rng.randrange(k + 2), rng) + (" " + edited(item, k, rng) if turn % 3 else "") + " end"
        found = decontaminate.Passages(["x" * 45, item], 0.1).search(text)
        edits, end = best_match(item, text)
        assert [(f["item"], f["edits"], f["end"]) for f in found] == ([(1, edits, end)] if edits <= k else []), (item, text)
        for f in found:
            assert distance(item, text[f["start"]:f["end"]]) == edits


def test_passages_with_deletions_start_where_they_stand():
    item = "the quick amber falcon left the quiet harbor before winter came"
    text = "prefix x " + item.replace("quick ", "")
    assert decontaminate.Passages([item], 0.1).search(text) == [{"item": 0, "start": 9, "end": len(text), "edits": 6}]


def test_one_letter_over_and_over():
    found = decontaminate.Passages(["a" * 5000, "ab" * 300], 0.1).search("b" + "a" * 300_000)
    assert found == [{"item": 0, "start": 1, "end": 5001, "edits": 0}]


def test_pseudonyms_need_a_key_to_link_runs(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    table(spark, ["pay 4227025300029028"]).write.parquet(f"{tmp_path}/documents.parquet")  # a made-up card
    texts = [jobs.pseudonymised_documents(spark, str(tmp_path), key).first().text for key in (None, None, "k", "k")]
    assert len(set(texts)) == 3 and texts[2] == texts[3]


def test_shards_are_even_and_keep_groups(spark):
    texts = [f"text {i // 3}" for i in range(300)] + ["hot"] * 150 + [f"alone {i}" for i in range(153)] + ODD
    rows = sharding.assign_shards(table(spark, texts)).collect()
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    by = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(slots == list(range(len(slots))) for slots in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    for r in rows:
        raw = (texts[r.id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    shards_of = {}
    for r in rows:
        shards_of.setdefault(texts[r.id], set()).add(r.shard)
    whole = sum(len(s) == 1 for t, s in shards_of.items() if t and t.startswith("text"))
    assert whole >= 85, whole


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand in for real ones.
    rng = random.Random(6)
    def text(i, toxic):
        words = prose(i, 80, 1).split()
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["blorp", "snurg", "frazzit"]))
        return " ".join(words)
    rows = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows[:600], (None, 1), ("x", None)], "text string, toxic int")
    model = toxicity.fit(docs)
    asked = spark.createDataFrame([*rows[600:], (None, 0), ("", 0)], "text string, score int")
    scored = model.score(asked.withColumn("p", F.col("score"))).collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == (r.p == 1) for r in scored) >= 295
    assert {r.score for r in toxicity.fit(docs.limit(0)).score(asked).collect()} == {0.0}


def test_a_common_text_is_one_weighted_row(spark, monkeypatch):
    rows = [(prose(i, 20, 1) + (" blorp" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]  # a made-up insult
    docs = spark.createDataFrame(rows + [("the very same text", 0)] * 4000, "text string, toxic int")
    kept = {}

    def stored(frame, name):
        kept[name] = frame.persist()
        return kept[name]

    monkeypatch.setattr(toxicity, "stored", stored)
    toxicity.fit(docs, max_rows=300)
    texts = kept["toxicity-texts"]
    assert 200 < texts.count() < 400
    assert {r.weight for r in texts.where("text = 'the very same text'").collect()} <= {4000.0}
    assert {r.weight for r in texts.where("text <> 'the very same text'").collect()} == {1.0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for frame in (quality.apply_quality_rules(none), lines.drop_repeated_lines(none), simhash.drop_near_copies(none),
                  pseudonyms.pseudonymise(none, "k"), sharding.assign_shards(none)):
        assert frame.count() == 0


def test_null_ids_and_repeated_rows(spark):
    texts = [prose(1), prose(1), None, "", prose(2)]
    docs = table(spark, texts, [None, None, None, 1, 1])
    assert quality.judged(docs).count() == 5
    assert quality.apply_quality_rules(docs).count() == 3
    assert simhash.drop_near_copies(docs).count() == 3
    assert lines.drop_repeated_lines(docs).count() == 5
    assert sharding.assign_shards(docs).count() == 5
