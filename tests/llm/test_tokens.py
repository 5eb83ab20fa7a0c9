"""Token counts, record files and piece encoding against the tokenizer libraries."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from apilens.llm import records
from apilens.llm.pieces import PieceModel, encode_pieces
from apilens.llm.runtime import byte_slices
from apilens.llm.token_counts import count_tokens
from apilens.llm.token_files import KEPT_CHARS, SLICE_BYTES, read_token_files, token_index, tokens_before, write_token_files
from apilens.llm.word_store import SPACES, WordStore, library_store

FILES = os.environ["TOKENIZER_DIR"]
# Made-up texts: double and leading spaces, special strings, separators that some tools take for spaces, a long word.
TEXTS = ["", None, "plain words, here.", "  two  spaces ", "a\n b\t\tc ", "x<|endoftext|> y <|endoftext|>", "don't 's we'll",
         "é é ñ Ünïcode", "\x1c a \x1d", "ΑΣ ΑΣ İ", "z" * 3000, " ", "▁ a▁ b", "日本語 テスト", "word " * 2000, "plain words, here."]
SCHEMA = "doc_id bigint, text string, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{FILES}/byte_bpe_50k.json")
    found = {r["doc_id"]: r for r in count_tokens(docs, f"{FILES}/byte_bpe_50k.json", limit=100).collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len(text.encode()), n, n > 100)


def test_record_files_round_trip(docs, tmp_dir):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{FILES}/word_bpe_49k.json")
    index = write_token_files(docs, f"{FILES}/word_bpe_49k.json", tmp_dir, end_id=1, files=3)
    rows = read_token_files(index.orderBy("n_tokens"), tmp_dir).join(tokens_before(index), "part").collect()
    found, start = {r["doc_id"]: r for r in rows}, 0
    for i, text in enumerate(t or "" for t in TEXTS):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert bytes(found[i]["ids"]) == ids.tobytes()
        assert found[i]["before"] + found[i]["first"] == start
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_and_ids_take_either_tokenizer(spark, tmp_dir, name):
    from tokenizers import Tokenizer
    library, texts = Tokenizer.from_file(f"{FILES}/{name}"), [t for t in TEXTS if t] + ["Hello there, World", "A Über. B", "Word"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    expected = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, f"{FILES}/{name}").collect()}
    assert counts == {i: len(ids) for i, ids in expected.items()}
    read = read_token_files(write_token_files(docs, f"{FILES}/{name}", tmp_dir, end_id=1, files=2), tmp_dir)
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read.collect()} == {i: [*ids, 1] for i, ids in expected.items()}


def test_the_index_lies_beside_its_files(docs, spark, tmp_dir):
    with open(f"{tmp_dir}/other.records", "wb") as f:
        f.write(b"of someone else")
    index = write_token_files(docs, f"{FILES}/word_bpe_49k.json", tmp_dir, files=3)
    again = token_index(spark, tmp_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, index.collect()))
    assert {f for f in os.listdir(tmp_dir) if f.endswith(".records")} == {r["file"] for r in index.collect()} | {"other.records"}


def test_damaged_record_is_noticed():
    units, lengths = np.arange(300, dtype=np.uint16), np.array([1, 199, 100])
    out = records.frame(units, lengths)
    at = np.cumsum(lengths + records.FRAME) - lengths - records.FRAME
    assert (records.unframe(out, at, lengths) == units).all()
    out[50] ^= 1
    with pytest.raises(ValueError, match="1 of 3 records"):
        records.unframe(out, at, lengths)


@pytest.mark.parametrize("data, crc", [(bytes(32), 0x8A9136AA), (b"\xff" * 32, 0x62A8AB43), (bytes(range(32)), 0x46DD794E)])
def test_published_checksums(data, crc):
    units = np.frombuffer(data, "<u2")
    masked = int(records.checksums(units, np.array([0]), np.array([len(units)]))[0])
    assert masked == ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=f"{FILES}/piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in encode_pieces(docs, f"{FILES}/piece_bpe_32k.model").collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        ids = library.encode(text)
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, library.decode(ids)), text[:40]


def test_memory_of_pieces_follows_no_table():
    with open(f"{FILES}/piece_bpe_32k.model", "rb") as f:
        model = PieceModel(f.read())
    # Made-up ids stand for those of the words, as only what is kept matters here.
    model.store.encode = lambda words: (np.full(len(words), 300, np.uint32), np.ones(len(words), np.int64))
    texts = pa.array([" ".join(f"{i:05}-{j:04}" for j in range(1000)) for i in range(1200)])  # no word comes twice
    rows = 0
    for row, ids, decoded in model.coded(texts):
        assert row == rows and len(ids) == len(decoded)
        assert texts.slice(row, len(ids)).nbytes < 1_100_000 and model.store.chars < 5_100_000
        assert pc.list_value_length(ids).to_pylist() == [1000] * len(ids)
        rows += len(ids)
    assert rows == len(texts)


def test_new_words_are_encoded_in_runs():
    runs = []

    def encode(words):  # made-up ids: the number that each word is
        runs.append(len(words))
        return np.array([int(w) for w in words], np.uint32), np.ones(len(words), np.int64)

    store, found = WordStore(encode, SPACES, bare_start=True, max_chars=KEPT_CHARS), []
    for _, part in byte_slices(pa.array([" ".join(map(str, range(i, i + 1000))) for i in range(0, 600_000, 1000)]), SLICE_BYTES):
        found.append(store.token_ids(part)[0])
        assert store.chars < KEPT_CHARS + SLICE_BYTES
    assert (np.concatenate(found) == np.arange(600_000)).all() and max(runs) <= 5000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_after_words(name):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{FILES}/{name}")
    # Made-up words with all sorts of marks after them.
    words = [w + a + b + c for w in ("Word", "über", "a") for a in ".,;:!?#$%&*()" for b in ("", *".,;:!?#$%&*()") for c in ("", "!!", ".)")]
    with open(f"{FILES}/{name}", encoding="utf-8") as f:
        ids, counts = library_store(f.read()).token_ids(pa.array([f"{w} {w}" for w in words]))
    expected = [library.encode(f"{w} {w}", add_special_tokens=False).ids for w in words]
    assert counts.tolist() == [*map(len, expected)] and ids.tolist() == [i for e in expected for i in e]


def test_best_score_merges_first():
    with open(f"{FILES}/piece_bpe_32k.model", "rb") as f:
        model = PieceModel(f.read())
    for word in ("aaaa", "theretherethere", "0123", "ﷺ", "unbelievable"):
        assert model.encode_word(" " + word) == model.library.encode(word)


def test_empty_table(spark, tmp_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, f"{FILES}/byte_bpe_50k.json").count() == 0
    assert read_token_files(write_token_files(none, f"{FILES}/word_bpe_49k.json", tmp_dir), tmp_dir).count() == 0
    assert encode_pieces(none, f"{FILES}/piece_bpe_32k.model").count() == 0
