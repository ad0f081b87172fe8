"""Training files and forms: against the vocabulary's library, plain versions and exact round trips."""

import hashlib
import os
import re
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewpulse.llm.fill_in_middle import fill_in_middle, restored_text
from viewpulse.llm.token_files import file_index, read_ids, text_encoder, write_token_files

TEXTS = [None, "", " ", "a", "  two  spaces ", "Ünï-cödé ² ³. ١٢", "é ΑΣ ΑΣ.", "日本語 text", "\x00\x1c\x7f", "𐍈🙂", "<s> <|endoftext|>x<|ENDOFTEXT|>", "it's I'LL we'd", "\r\n\tx y　z",
         "word, " * 3000, "x" * 3000, "same text", "same text", "with <S> inside", "a<", "S>b <P", "<P><M>"]


@pytest.fixture
def documents(spark):
    """Odd texts several times over, null and repeated keys, and columns named like those that operators make."""
    rows = [(None if i % 50 == 3 else (i * 37) % 1000 // 2, TEXTS[i % len(TEXTS)], "clash", 7) for i in range(1000)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, ids int").repartition(5)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def files(spark, documents, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    write_token_files(documents, scratch, text_encoder(vocabulary(), end=2))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return scratch


def test_files_hold_the_library_ids_in_order(spark, documents, files):
    library = Tokenizer.from_file(vocabulary())
    expected = sorted((r.doc_id is not None, r.doc_id or 0, tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (2,)) for r in documents.collect())
    stored = read_ids(file_index(spark, files)).orderBy("start").collect()
    assert sorted((r.key is not None, r.key or 0, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in stored) == expected
    keys = [(r.key is not None, r.key or 0) for r in stored]
    assert keys == sorted(keys)
    start = 0
    for r in stored:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    assert len({r.path for r in stored}) > 1


def test_any_zstandard_reader_unpacks_a_file(spark, files):
    rows = read_ids(file_index(spark, files)).orderBy("start").collect()
    path = rows[0].path
    content = open(path, "rb").read()
    ids = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert ids == b"".join(r.ids for r in rows if r.path == path)
    assert struct.unpack("<I", content[-4:]) == (0x8F92EAB1,)


def test_only_requested_documents_are_read(spark, files):
    index = file_index(spark, files)
    wanted = index.where("key in (5, 250)")
    whole = {(r.start, r.ids) for r in read_ids(index).collect() if r.key in (5, 250)}
    # Every other frame is overwritten with zeros, which would raise an error if it were unpacked.
    kept = {(r.path, r.offset) for r in wanted.collect()}
    for r in index.collect():
        if (r.path, r.offset) not in kept:
            with open(r.path, "r+b") as file:
                file.seek(r.offset)
                file.write(b"\0" * r.packed)
    assert {(r.start, r.ids) for r in read_ids(wanted).collect()} == whole and len(whole) >= 2
    with pytest.raises(Exception, match="[zZ]std"):
        read_ids(index).collect()


def test_no_documents_give_no_files(spark, documents, scratch):
    write_token_files(documents.limit(0), scratch, text_encoder(vocabulary()))
    assert read_ids(file_index(spark, scratch)).count() == 0


def plain_example(key, text):
    """(n, form, prefix_chars, middle_chars, output), by a loop over the units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_a_plain_version(documents):
    made = documents.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("e"))
    rows = made.select("*", restored_text(F.col("e.output"), F.col("e.form")).alias("restored")).collect()
    assert {r.e.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == 1000
    for r in rows:
        assert tuple(r.e) == plain_example(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert documents.limit(0).select(fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0
