"""URL rules, web archives, packing and segmentation: small cases and exact round trips."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import jobs, nbest, packing, url_filter, warc

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [(1, "Hello, world!\n  Two  spaces"), (2, None), (3, ""), (4, "über 漢字 \U0001F34B " * 900), (5, "a<|endoftext|>b"),
         (6, "x" * 3000), (6, "x" * 3000), (None, "no id")]


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/x", "http://www.example.com/en/", "https://badexample.com/en/", "http://example.com",
            "http://x.net/es/1?q", "ftp://other.org/cart/1", "no scheme", None, "http://b.com/en/?u=http://x.net/es/"]
    rules = url_filter.rule_table(spark, [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
                                          ("net/es/", "block"), ("*/cart/*", "block")])
    found = url_filter.match_urls(spark.createDataFrame(list(enumerate(urls)), "id int, url string"), rules)
    rows = {r.id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows[0] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert [rows[i][2] for i in range(1, 9)] == [
        "www.example.com/en/", "com/", None, "net/es/", "*/cart/*", None, None, "com/"]
    assert rows[6][:2] == rows[7][:2] == ("", "")


@pytest.mark.parametrize("in_scan", [1000, 0])
def test_url_rules_equal_brute_force(spark, monkeypatch, in_scan):
    monkeypatch.setattr(url_filter, "RULES_IN_SCAN", in_scan)
    hosts = ["casino-win.com", "my.Casino.net", "casinos.org", "mycasino.com", "xxx.example.com", "example.com", "ads.b-c.net"]
    paths = ["", "/", "/en/1", "/a/login/x", "/login", "/wp-login.php", "/casino/", "/x/ads/?ads", "/en/search/é"]
    urls = [(f"https://{h}{p}",) for h in hosts for p in paths] + [(None,), ("",), ("https://xxx.example.com",)]
    rules = [(p, "block", 1) for p in url_filter.NO_PROSE] + [
        ("example.com/en/", "allow", 2), ("*", "allow", 0), ("c*m/en", "allow", 1), ("^b-c^net/", "allow", 1)]

    def fits(rule, site):
        start = r"[^/]*" if rule[0] in "/*^" else r"(?:[^/]*\.)?"
        return re.match(start + re.escape(rule).replace(r"\*", ".*").replace(r"\^", r"\b"), site)

    table = spark.createDataFrame(rules, "rule string, verdict string, rank int")
    found = url_filter.match_urls(spark.createDataFrame(urls, "url string"), table).collect()
    assert len(found) == len(urls) and {r.verdict for r in found} == {"allow", "block"}
    for r in found:
        best = min((-rank, -len(rule), rule, verdict) for rule, verdict, rank in rules if fits(rule, r.host + r.path))
        assert (r.rule, r.verdict) == best[2:], r
    assert url_filter.match_urls(spark.createDataFrame([], "url string"), table).count() == 0


def test_archives_return_what_was_written(spark, scratch):
    long = "".join(f"<p>{i} WARC/1.1\r\n\r\n\r\n</p>" for i in range(20_000))
    pages = [(3, "u", long), (1, "u\r\nX: y", "é" * 50), (2, None, "é" * 50), (4, "u", "é" * 49), (5, "u", "é" * 49),
             (6, "u", None), (7, "u", long), (8, "u", "")]
    path = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id int, url string, html string"), path)
    payloads = {int(r.page): r for r in warc.read_payloads(spark, path).collect()}
    for page, _, html in pages:
        if page not in (2, 7):
            assert bytes(payloads[page].payload) == (html or "").encode()
    report = {int(r.page): r for r in warc.archive_report(spark, path).collect()}
    assert {i: r.refers_to for i, r in report.items() if r.record_type == "revisit"} == {2: "1", 7: "3"}
    assert report[7].payload_bytes == len(long.encode())
    assert report[2].payload_digest == hashlib.sha256(("é" * 50).encode()).hexdigest()


def _stored(path, version, records):
    """An archive made up for the test, of (header fields, block, stated length or None)."""
    os.mkdir(path)
    with open(os.path.join(path, "a.warc"), "wb") as file:
        for fields, block, length in records:
            head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
            size = len(block) if length is None else length
            file.write(f"WARC/{version}\r\n{head}Content-Length: {size}\r\n\r\n".encode() + block + b"\r\n\r\n")
    return path


@pytest.mark.parametrize("version", ["1.0", "1.1"])
def test_records_of_both_versions_that_quote_records(spark, scratch, version):
    quoted = b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx and WARC/1.1\r\n"
    blocks = [b"HTTP/1.1 200 OK\r\n\r\none", quoted, b"", b"cut off", b"HTTP/1.1 200 OK\r\n\r\nlast"]
    path = _stored(os.path.join(scratch, "a"), version, [
        ({"WARC-Type": "response", "WARC-Record-ID": f"<{i}>", "WARC-Target-URI": str(i)}, block, 90 if i == 3 else None)
        for i, block in enumerate(blocks)])
    found = {r.url: r.payload for r in warc.read_payloads(spark, path).collect()}
    assert found == {"0": b"one", "1": quoted[19:], "2": b"", "3": None, "4": b"last"}


def test_damaged_segments_give_no_payload(spark, scratch):
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    records = []

    def add(name, parts, total=None, left_out=None, broken=b""):
        whole = head + broken + b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"
        cuts = [whole[:70], whole[70:90], whole[90:]]
        for number, part in enumerate(cuts, 1):
            fields = {"WARC-Type": "response" if number == 1 else "continuation", "WARC-Record-ID": f"<{name}{number}>",
                      "WARC-Target-URI": name, "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": f"<{name}1>"}
            if number == 3:
                fields["WARC-Segment-Total-Length"] = total or len(whole)
            if number != left_out:
                records.append((fields, part, None))

    text = [b"some words " * 3, b"and more " * 5]
    add("whole", text)
    add("lost", text, left_out=2)
    add("length", text, total=7)
    add("chunk", text, broken=b"zz\r\n")
    path = _stored(os.path.join(scratch, "a"), "1.1", records[::-1])
    found = {r.url: r.payload for r in warc.read_payloads(spark, path).collect()}
    assert found == {"whole": b"".join(text), "lost": None, "length": None, "chunk": None}


def test_packing_places_every_token_once(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    docs = spark.createDataFrame(TEXTS, "doc_id int, text string").repartition(3)
    pieces = packing.pack(docs, path, length=64).collect()
    expected = sorted((str(i), [*exact.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in TEXTS)
    starts = sorted((p for p in pieces), key=lambda p: (p.sequence_id, p.offset))
    at, found, current = 0, [], []
    for p in starts:
        assert p.sequence_id * 64 + p.offset == at and p.ids_crc32 == zlib.crc32(p.ids)
        at += p.length
        current += np.frombuffer(p.ids, np.uint32).tolist()
        if p.start + p.length == p.doc_tokens:
            found.append((str(p.doc_id), current))
            current = []
    assert sorted(found) == expected
    packed = packing.sequences(packing.pack(docs, path, length=64)).collect()
    assert sorted(len(r.ids) // 4 for r in packed)[1:] == [64] * (len(packed) - 1)
    assert packing.pack(docs.limit(0), path).count() == 0


@pytest.fixture(scope="module")
def lattice():
    return nbest.PieceLattice(os.path.join(FOLDER, "piece_bpe_32k.model"))


def _all_paths(lattice, word):
    own = tuple(lattice.best(word)[0])  # this also spells characters that the model lacks

    def paths(at):
        if at == len(word):
            yield 0.0, ()
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in lattice.ids:
                for total, path in paths(end):
                    yield total + lattice.scores[word[at:end]], lattice.ids[word[at:end]] + path
    every = list(paths(0))
    # The model's own encoding counts as much as the best path.
    return sorted(((max(every)[0] if path == own else score, path) for score, path in every), reverse=True)


def test_best_segmentations_equal_all_paths(lattice):
    text = "the cat's zqx é"
    words = nbest._UNITS.findall(" " + text)
    every = sorted((sum(s for s, _ in combination) for combination in itertools.product(
        *[_all_paths(lattice, w) for w in words])), reverse=True)
    ids, score, others = lattice.segment(text, 6)
    assert np.allclose([score, *[o["score"] for o in others]], every[:6])
    different = {tuple(ids.tolist()), *[tuple(nbest.edited(ids, o["edits"])) for o in others]}
    assert len(different) == 6 and {lattice.decode(path) for path in different} == {text}


def test_words_that_begin_alike_share_their_search(lattice, monkeypatch):
    class Counted(dict):
        looked_up = 0

        def get(self, key):
            self.looked_up += 1
            return super().get(key)

    words = [" " + "segmentation"[:n] + end for n in range(4, 13) for end in ("", "s", "é")]
    alone = [lattice.best(w) for w in words]
    scores = Counted(lattice.scores)
    monkeypatch.setattr(lattice, "scores", scores)
    for word in words:
        lattice.best(word)
    one_by_one, scores.looked_up = scores.looked_up, 0
    monkeypatch.setattr(lattice, "known", nbest._KnownWords())
    lattice.learn(words)
    assert scores.looked_up < one_by_one / 2
    known = lattice.known
    for word, (ids, score, loss) in zip(words, alone):
        at = known[word]
        assert (known.ids[known.ends[at]:known.ends[at + 1]].tolist(), known.scores[at], known.losses[at]) == (ids, score, loss)


def test_the_best_segmentation_is_the_encoding_of_the_model(spark, data_dir):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text").unionByName(
        spark.createDataFrame([*TEXTS, (9, " \n\nder, are les \n x  "), (10, "a\n"), (11, " ")], "doc_id int, text string"))
    encode = sentencepiece.SentencePieceProcessor(model_file=model).encode
    rows = nbest.segment(docs, model).collect()
    assert len(rows) > 1000 and all(r.pieces.ids == encode(r.text or "") for r in rows)


def test_segmentation_round_trip(spark):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    rows = nbest.segment(spark.createDataFrame(TEXTS, "doc_id int, text string"), model).select("text", "pieces.*")
    for r in nbest.decode(rows, model, to="back").collect():
        assert r.back == (r.text or "")


def test_segmentation_job_tells_whether_texts_come_back(spark, scratch):
    spark.createDataFrame(TEXTS, "doc_id int, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    assert [r.intact for r in jobs.best_segmentations(spark, scratch).collect()] == [True] * len(TEXTS)


def test_a_text_that_does_not_come_back_is_not_intact(lattice, monkeypatch):
    monkeypatch.setattr(nbest, "_lattice", lambda path: lattice)
    monkeypatch.setitem(lattice.text, lattice.segment("word", 1)[0][-1], b"?")
    found = next(nbest._segmenter("", 1).func(iter([pa.array(["word", "1"])])))
    assert found.field("intact").to_pylist() == [False, True]
