"""Token operators against the tokenizer libraries, on texts with odd characters and spacing."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import byte_pairs, packing, token_counts
from tillroll.llm.vocabulary import load_encoding, vocabulary_path

ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "   leading and  double   spaces  ",
    "tabs\tand\n\n new \r\n lines \n",
    "it's they'll 'tis we''re ' s",
    "naïve café — ſtraße 東京タワー 🙂🙃 ‍́",
    "x" * 3000,
    "ab" * 2500 + " " * 700 + "!?" * 900,
    "a\x1cb \x1c c\x85d  e  f",
    "<|endoftext|> is plain text 12345 67 8",
    "\x00\x01 nul",
] + ["".join(random.Random(seed).choices("ab cd'st .,\n1é　", k=400)) for seed in range(40)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, text, "clash", 7) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", None, None), (0, "same id", "", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")


def test_encoding_equals_the_library_and_decodes_back(texts):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(texts, path), path).collect()
    expected = {(r.doc_id, r.text or "") for r in texts.collect()}
    assert len(rows) == texts.count()
    found = {(r.doc_id, bytes(r.content).decode()) for r in rows}
    assert found == expected
    for row in rows:
        ids = load_encoding(path).encode_ordinary(bytes(row.content).decode())
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids


def test_both_vocabulary_files_give_the_tokenizer_librarys_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        encoding = load_encoding(vocabulary_path(name))
        for text in filter(None, ODD_TEXTS):
            assert encoding.encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_edited_counts_equal_a_fresh_count():
    encode = load_encoding(vocabulary_path("byte_bpe_50k.tiktoken")).encode_ordinary
    dice = random.Random(5)
    for text in filter(None, ODD_TEXTS):
        leaves = token_counts.cut_leaves(text, 12)
        assert "".join(leaves) == text
        tree = token_counts.TokenTree(leaves, [len(encode(leaf)) for leaf in leaves], lambda part: len(encode(part)))
        assert tree.tokens[1] == len(encode(text))
        for _ in range(30):
            start = dice.randint(0, len(text))
            stop = min(len(text), start + dice.choice([0, 1, 2, 9, 40]))
            new = "".join(dice.choices("a b'sé \n1", k=dice.choice([0, 1, 2, 15])))
            text = text[:start] + new + text[stop:]
            tree.replace(start, stop, new)
            assert tree.tokens[1] == len(encode(text)), (start, stop, new)
            assert "".join(tree.leaves) == text


def test_recount_of_documents(spark):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    # Made-up addresses.
    rows = [(1, "write to ann@example.com or bob@mail.example.org now " * 40), (2, None), (3, ""), (4, "nothing here"), (4, "nothing here")]
    counted = token_counts.count_documents(spark.createDataFrame(rows, "doc_id long, text string"), path)
    found = token_counts.recount_documents(counted.withColumn("edits", token_counts.email_edits("text")), path).collect()
    encode = load_encoding(path).encode_ordinary
    assert len(found) == 5
    for row in found:
        text = dict(rows)[row.doc_id] or ""
        assert row.n_tokens == len(encode(text))
        assert row.n_tokens_edited == len(encode(token_counts.EMAIL.sub("<email>", text))) == sum(row.leaf_tokens)
        assert row.n_edits == len(token_counts.EMAIL.findall(text))


def test_packing_keeps_every_token_once(spark, texts):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)  # as it is, with <|endoftext|> as a token of its own
    docs = spark.createDataFrame([(i, (text or "") * k) for k in (1, 3, 9) for i, text in enumerate(ODD_TEXTS, 100 * k)], "doc_id long, text string")
    pieces = packing.pack_documents(docs.unionByName(texts.select("doc_id", "text").where("doc_id > 0")), path, length=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        documents[piece.doc_id].append((piece.start, ids, piece.doc_tokens))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for row in docs.collect():
        ids = [i for _, part, _ in sorted(documents[row.doc_id]) for i in part]
        assert ids == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        assert {total for _, _, total in documents[row.doc_id]} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_each_document_goes_where_the_sum_of_squares_grows_least():
    dice, length = random.Random(8), 32
    packer = packing.Packer(length)
    for doc in range(2000):
        size = dice.choice([1, 2, 3, 5, 8, 13, 21, 31])
        before = packer.counts.copy()
        costs = {}
        for level in range(length - size + 1):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < length
                costs[level] = int((after**2).sum())
        assert costs[packer.best_level(size)] == min(costs.values())
        list(packer.add(doc, np.zeros(size, "<u4")))


def test_packing_wastes_little():
    dice, packer = random.Random(2), packing.Packer(2048)
    rows = [row for doc in range(3000) for row in packer.add(doc, np.zeros(dice.randint(1, 4000), "<u4"))] + list(packer.finish())
    filled: dict[int, int] = defaultdict(int)
    for row in rows:
        filled[row[5]] += row[2]
    padded = sum(2048 if size & (size - 1) else size for size in filled.values())
    assert padded == sum(filled.values())


def test_open_windows_are_bounded():
    packer = packing.Packer(64, held_tokens=500)
    dice, total, out = random.Random(1), 0, []
    for doc in range(3000):
        ids = np.arange(dice.choice([1, 7, 33, 40, 64, 150]), dtype="<u4")
        total += len(ids)
        out += packer.add(doc, ids)
        assert packer.held <= 500 + 64
        assert packer.held == sum(level * len(windows) for level, windows in enumerate(packer.open))
    out += packer.finish()
    assert sum(row[2] for row in out) == total


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    assert byte_pairs.encode_documents(docs, path).count() == 0
    assert packing.pack_documents(docs, path).count() == 0
    assert token_counts.count_documents(docs, path).count() == 0


def test_digests_of_a_known_text(spark, tmp_path):
    spark.createDataFrame([(5, "Hello world")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = byte_pairs.encoding_digests(spark, str(tmp_path)).first()
    assert row.decoded_sha256 == hashlib.sha256(b"Hello world").hexdigest()
    assert row.n_tokens == 2
