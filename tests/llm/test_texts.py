"""Operators that judge or encode one text at a time, against plain versions and the libraries.
Credentials, licence notices and damaged texts here are made up for the tests."""

import base64
import bz2
import gzip
import lzma
import math
import os
import re
import resource
import textwrap
import urllib.parse
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from viewpulse.llm import piece_codec
from viewpulse.llm.language_id import fit_language_model, predict_language
from viewpulse.llm.license_digests import find_licenses, known_licenses
from viewpulse.llm.license_texts import FULL_TEXTS, MIT
from viewpulse.llm.piece_codec import decode_pieces, encode_pieces
from viewpulse.llm.quality_rules import BUCKETS, fit_ratio, quality_rules
from viewpulse.llm.secret_layers import find_secrets, findings, redact, redact_secrets
from viewpulse.llm.site_quality import classify_quality, fit_evidence
from viewpulse.llm.token_counts import token_count

OFFICIAL = "/usr/share/common-licenses"
ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "▁ under", "Ünï-cödé ² ³. ١٢", "é ΑΣ ΑΣ.", "日本語 text", "\x00\x1c\x7f", "𐍈🙂", "<s> <|endoftext|>x<|ENDOFTEXT|>",
             "it's I'LL we'd", "\r\n\tx y　z", "word " * 3000, "x" * 3000, "same", "same"]


@pytest.fixture
def odd(spark):
    """Odd texts, with columns named like those that operators make."""
    rows = [(i if i != 3 else None, t, "clash", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(odd):
    model = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    encoded = odd.select("text", encode_pieces(F.col("text"), model).alias("ids"))
    for text, ids, decoded in encoded.select("text", "ids", decode_pieces(F.col("ids"), model)).collect():
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected)


@pytest.fixture
def codec():
    return piece_codec.PieceCodec(Path(tokenizer("piece_bpe_32k.model")).read_bytes())


def test_words_of_short_parts_are_merged_together(codec, monkeypatch):
    """Line ends, which the vocabulary lacks, and other alphabets need no agenda for each word."""
    monkeypatch.setattr(codec, "merge", lambda run: pytest.fail(f"{run!r} was merged alone"))
    texts = ["one.\nTwo,\n\n\tthree  (Four)5six", " überéñ-ça\nva ", "это\nслово, λόγος", "a" * 39 + "\n" + "b" * 39]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == codec.library.encode(text, add_bos=True, add_eos=True)


def test_full_memory_keeps_words_in_use(codec, monkeypatch):
    monkeypatch.setattr(piece_codec, "REMEMBERED_CHARACTERS", 0)
    codec.encode(["some words return", "others never"])
    learned, learn = [], codec.learn
    monkeypatch.setattr(codec, "learn", lambda runs: (learned.extend(runs), learn(runs)))
    codec.encode(["some new words return"])
    assert learned == ["new"] and sorted(codec.runs) == ["new", "return", "some", "words"]


def test_token_counts_equal_the_library(odd):
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    for text, n in odd.select("text", token_count(F.col("text"), file)).collect():
        assert n == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_languages(spark, odd):
    samples = {"en": "the cat sat on the mat and looked at the moon", "de": "der Hund läuft durch den Wald und sucht einen Stock", "fr": "le chat est sur la table et regarde les étoiles"}
    labelled = spark.createDataFrame([(t, k) for k, t in samples.items() for _ in range(5)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = fit_language_model(labelled)
    assert model.languages == ["de", "en", "fr"]
    found = spark.createDataFrame([("the moon and the cat",), ("der Wald und den Hund",), ("les étoiles sur la table",), ("12 !?",), (None,), ("",)], "text string").select(predict_language(F.col("text"), model).alias("p")).collect()
    assert [r.p.language for r in found] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= r.p.score <= 1 for r in found)
    assert odd.select(predict_language(F.col("text"), model)).count() == len(ODD_TEXTS)
    nothing = fit_language_model(labelled.limit(0))
    assert nothing.predict(["the cat"]) == (["und"], [0.0])


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark, odd):
    clean = "the quick brown fox jumps over a lazy dog while seven small birds watch from their old wooden fence and sing about spring"
    junk = " ".join(f"{w}###" for w in clean.split())
    rows = [(100, clean), (101, junk), (102, "a b c d e f g h i " * 5), (103, "one\none\n\none two\n<&> x")]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    corpus = docs.unionByName(spark.createDataFrame([(200, junk)] * 20 + [(201, clean)] * 20, docs.schema))
    judged = quality_rules(docs, fit_ratio(corpus, F.col("doc_id").isin(100, 201)))
    texts = dict(enumerate(ODD_TEXTS)) | dict(rows) | {None: ODD_TEXTS[3]}
    result = {r.doc_id: r for r in judged.collect()}
    assert len(result) == len(ODD_TEXTS) + len(rows)
    for key, r in result.items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[key]), key
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert result[100].kept and not result[101].kept and not result[101].base_failed and not result[102].kept
    assert set(fit_ratio(corpus, F.lit(False))) == {0.0}


def plain_grams(text):
    """Hash buckets of the words and of neighbouring words of a text."""
    hashes = [xxhash.xxh64_digest(w.encode(), seed=42)[::-1] for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    number = lambda h: int.from_bytes(h, "little")
    grams = [number(h) for h in hashes]
    for a, b in zip(hashes, [*hashes[1:], None]):
        first = xxhash.xxh64_intdigest(a, seed=42)
        grams.append(xxhash.xxh64_intdigest(b, seed=first) if b else first)
    return [(g - (1 << 64) if g >> 63 else g) % BUCKETS for g in grams]


def test_likeness_equals_a_plain_version(spark, odd):
    good = odd["doc_id"] % 2 == 0
    judged = {r.doc_id: r.likeness for r in quality_rules(odd, fit_ratio(odd, good)).collect()}
    every, trusted = Counter(), Counter()
    for i, text in enumerate(ODD_TEXTS):
        every.update(plain_grams(text))
        if i % 2 == 0:
            trusted.update(plain_grams(text))
    share = trusted.total() / every.total()
    ratio = lambda g: math.log((trusted[g] + 5 * share) / (every[g] + 5)) - math.log(share)
    for key, likeness in judged.items():
        grams = plain_grams(ODD_TEXTS[3 if key is None else key])
        expected = sum(map(ratio, grams)) / max(len(grams), 1)
        assert likeness == pytest.approx(expected, abs=1e-3), key


def test_junk_anywhere_in_words_counts(spark):
    clean = "the quick brown fox jumps over a lazy dog while seven small birds watch from their old wooden fence and sing about spring"
    forms = ["{}", "&&&{}", "t&&&{}", "{}&&&"]
    rows = [(i, " ".join(form.format(w) for w in clean.split())) for i, form in enumerate(forms)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    corpus = docs.unionByName(spark.createDataFrame(rows * 20, docs.schema))
    judged = quality_rules(docs, fit_ratio(corpus, F.col("doc_id") == 0)).collect()
    assert {r.doc_id for r in judged if r.kept} == {0}


def test_secrets_in_layers(odd):
    secret = 'token = "abcdef123456"'
    once = base64.b64encode(secret.encode()).decode()
    packed = base64.b64encode(gzip.compress(gzip.compress(secret.encode()))).decode()
    for hidden in (urllib.parse.quote(secret), once, packed, base64.b64encode(once.encode()).decode(), r"token=\x61bcdefgh"):
        text = f"see {hidden} here"
        plain, decoded = findings(text)
        assert plain == [] and [k for _, _, k in decoded] == ["assign"], hidden
        assert all(4 <= a < b <= 4 + len(hidden) for a, b, _ in decoded)
    plain, _ = findings("PassWord:'abc' secret=abcdef AKIA" + "A" * 16 + " AKIAB " + "0a" * 12)
    assert plain == [(15, 28, "assign"), (29, 49, "access"), (56, 80, "hex")]
    found = odd.select(find_secrets(F.col("text")).alias("f")).select("f.*").collect()
    assert all(r.plain == [] and r.decoded == [] for r in found)
    assert sorted(map(str, redact_secrets(odd).collect())) == sorted(map(str, odd.select(odd.columns).collect()))


def test_secrets_in_wrapped_base64():
    secret = 'token = "abcdef123456"'
    filler = " ".join(str(i * i) for i in range(60))
    open_one, packed = f"{filler[:50]}{secret} {filler}".encode(), gzip.compress(f"{filler} {secret}".encode())
    for newline in ("\n", "\r\n  "):
        for after in (" here", "\nhere"):
            wrapped = [base64.encodebytes(p).decode().strip().replace("\n", newline) for p in (open_one, packed)]
            # The secret is at bytes 50 to 71, which are characters 66 to 95 and go on in the second line.
            assert (4 + 66, 4 + 95 + len(newline), "assign") in findings(f"see\n{wrapped[0]}{after}")[1]
            assert (4, 4 + len(wrapped[1].rstrip("=")), "assign") in findings(f"see\n{wrapped[1]}{after}")[1]
    # A word of its own below full lines does not hide what they say.
    full = base64.b64encode((filler[:50] + secret + filler)[:114].encode()).decode()
    assert (66, 96, "assign") in findings(f"{full[:76]}\n{full[76:]}\nzzzzzzz")[1]


def test_secrets_in_later_members_of_archives():
    parts = [b"nothing here, ", b'token = "abcdef123456"']
    for tools in ((gzip, gzip), (bz2, bz2), (lzma, lzma), (gzip, lzma)):
        packed = base64.b64encode(b"".join(t.compress(p) for t, p in zip(tools, parts)) + b"\0\0 rest").decode()
        assert [k for _, _, k in findings(f"see {packed} here")[1]] == ["assign"], tools


def test_secrets_in_deep_layers():
    assert (4, 4 + 10001 + 24, "assign") in findings(f"see {'%' + '25' * 5000}70assword=hunter2hunter2 x")[1]
    packed = b'token = "abcdef123456"'
    for _ in range(1500):
        packed = zlib.compress(packed, 0)
    assert [k for _, _, k in findings(base64.b64encode(packed).decode())[1]] == ["assign"]


def test_secrets_behind_large_payloads():
    tool = zlib.compressobj(9, zlib.DEFLATED, 31)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    packed = b"".join([*(tool.compress(b"nothing to see here\n" * 50_000) for _ in range(100)), tool.compress(b'token = "abcdef123456"'), tool.flush()])
    hidden = base64.b64encode(gzip.compress(packed)).decode()
    assert findings(f"see {hidden} here")[1] == [(4, 4 + len(hidden.rstrip("=")), "assign")]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 150_000  # kB, for 100 MB of text


def plain_spans(text):
    """Secrets written openly, found without the search's shortcuts."""
    found = []
    for m in re.finditer(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, m.end(), "assign")] * (len(m[1]) >= 6)
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


@given(st.lists(st.sampled_from(["password", "Secret", "api_key", "=", ":", " ", '"', "abc", "0123456789ab", "AKIA", "ABCDEFGH12", "ſ", "é", "\n", "%41", "\\u0041", "x"]), max_size=30))
@settings(max_examples=400, deadline=None)
def test_open_secrets_equal_a_plain_version(parts):
    text = "".join(parts)
    plain, decoded = findings(text)
    assert plain == plain_spans(text)
    assert all(0 <= a < b <= len(text) for a, b, _ in decoded)


def test_licences(spark, odd):
    rows = [(1, "Copyright (c) 2020 Somebody\n" + MIT.upper().replace(",", "")), (2, "text\nReleased under the MIT Licence.\nmore\nthis work is licensed under Creative Commons Attribution-NonCommercial 4.0 International"), (3, "under no licence")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.license_id, r.whole, r.n_lines) for r in find_licenses(docs, known_licenses(docs)).collect()}
    assert found == {(1, "MIT", True, 0), (2, "MIT", False, 1), (2, "CC-BY-NC-4.0", False, 1)}
    assert find_licenses(odd, known_licenses(odd)).count() == 0


@pytest.mark.parametrize("text, name", [
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"), ("# SPDX-License-Identifier: MIT", "MIT"), ("GNU General Public License v3.0 or later", "GPL-3.0-or-later"),
    ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("released under the GNU Lesser General Public Licence, version 2.1, or (at your option) any later version", "LGPL-2.1-or-later"),
])
def test_licence_notices(spark, text, name):
    docs = spark.createDataFrame([(1, f"first line\n{text}\nlast line")], "doc_id long, text string")
    assert [(r.license_id, r.n_lines) for r in find_licenses(docs, known_licenses(docs)).collect()] == [(name, 1)]


def test_whole_licences(spark):
    texts = {name: textwrap.fill(text, 57) for name, text in FULL_TEXTS}
    if os.path.isdir(OFFICIAL):  # kept there by some Linux distributions
        names = {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0", "GPL-2": "GPL-2.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}
        texts |= {f"{name} official": open(os.path.join(OFFICIAL, file), errors="replace").read() for file, name in names.items()}
    owned = [(name, "Copyright 2021 Somebody\n" + text.upper()) for name, text in texts.items()]
    changed = [(f"{name} changed", text.rsplit(None, 1)[0] + " other") for name, text in texts.items()]
    docs = spark.createDataFrame(owned + changed, "doc_id string, text string")
    found = {r.doc_id: r.license_id for r in find_licenses(docs, known_licenses(docs)).where("whole").collect()}
    assert found == {name: name.removesuffix(" official") for name, _ in owned}


def test_site_quality(spark):
    good, bad = "a calm report on {} with facts", "you worthless {} clown"
    rows = [(i, (bad if i % 4 == 0 else good).format(f"w{i}"), f"h{i % 3}", f"p{i % 2}", i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None)], "doc_id long, text string, host string, path string, bad boolean")
    judged = classify_quality(docs, fit_evidence(docs.where("doc_id < 300"))).collect()
    assert len(judged) == 401
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged if r.doc_id is not None)
