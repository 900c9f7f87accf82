"""Token operators against the tokenizer libraries."""

import random

import numpy as np
import pytest

from pitwall.llm import chat_format, sentencepiece_codec, token_counts, token_files, word_table

# Made-up pieces of text: runs of white space, marks, special strings and rare characters.
PARTS = [" ", "  ", "\n", " \n", "\t", "\x85", "\x1c", "　", "▁", "a", "The", "ing", "é", "漢", "😀", "ﬁ", "İ", "'s", ".", "%%",
         "1", "<s>", "</s>", "<|endoftext|>", "<|ENDOFTEXT|>", "x" * 60]


def made_up_texts(n=3000):
    choice = random.Random(5)
    texts = ["".join(choice.choice(PARTS) for _ in range(choice.randint(0, 12))) for _ in range(n)]
    return [None, "", " ", "a ", " a", "word " * 40_000, *texts]


@pytest.fixture
def rows(docs):
    return docs(list(enumerate(made_up_texts())))


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_sentencepiece_ids_and_text_equal_the_library(rows, tokenizer_dir):
    import sentencepiece

    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in sentencepiece_codec.encode(rows, model, decoded=True).collect()}
    for i, text in enumerate(made_up_texts()):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids_of(found[i].token_ids) == expected
        assert found[i].decoded_text == library.decode(expected)


def test_the_agenda_merges_the_best_pair_first(tokenizer_dir):
    encoder = sentencepiece_codec.PieceEncoder(f"{tokenizer_dir}/piece_bpe_32k.model")
    words = ["international", "aaaaaaa", "", "\nnext", "xylophone,", "ab" * 20]
    order, ids, sizes = encoder.encode_words(words)
    assert [i for w in order for i in encoder.merge(w)] == ids.tolist()
    assert [len(encoder.merge(w)) for w in order] == sizes.tolist()


def test_a_full_word_table_changes_nothing(tokenizer_dir):
    import pyarrow as pa

    encoder = sentencepiece_codec.PieceEncoder(f"{tokenizer_dir}/piece_bpe_32k.model")
    texts = pa.array([f"w{i} w{i % 7}" for i in range(500)], pa.large_string())
    whole = encoder.encode_texts(texts)
    encoder.table = word_table.WordIds(encoder.encode_words, capacity=10)
    parts = [encoder.encode_texts(texts.slice(k, 50)) for k in range(0, 500, 50)]
    assert np.concatenate([p[0] for p in parts]).tolist() == whole[0].tolist()


def test_counts_equal_the_library(rows, tokenizer_dir):
    from tokenizers import Tokenizer

    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    found = {r.doc_id: r for r in token_counts.count_tokens(rows, file, 5).collect()}
    for i, text in enumerate(made_up_texts()):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 5)


def test_token_files_hold_what_the_library_gives(spark, rows, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    file, path = f"{tokenizer_dir}/word_bpe_49k.json", str(tmp_path / "ids")
    library = Tokenizer.from_file(file)
    index = token_files.write_token_files(rows.repartition(5), file, 1, path)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(made_up_texts()):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[i].start, ids_of(found[i].token_ids)) == (start, expected)
        start += len(expected)
    assert sum(s["n_tokens"] for s in index["shards"]) == start


def test_token_files_of_an_empty_table(spark, docs, tokenizer_dir, tmp_path):
    token_files.write_token_files(docs([]), f"{tokenizer_dir}/word_bpe_49k.json", 1, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_escapes_are_reversible():
    for text in ["</s>", "<\\/s>", "a<\\\\s>[INST][\\/INST]", "<", "[INST", "<</s>", "\\"]:
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert not any(m in chat_format.escape(text) for m in chat_format.MARKS)


def test_the_loss_mask_covers_assistant_texts(spark, tokenizer_dir):
    import hashlib

    # Made-up turns that quote the control strings, out of order and with nulls.
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "[/INST]"), (1, 2, None, None), (1, 3, "assistant", " é\n"),
             (None, None, "assistant", "lost")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").selectExpr("*", "0 position")
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    found = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(df, file), file).collect()}
    said = "user\n[/INST]\nassistant\n</s>[INST] ok\n\n\nassistant\n é\n\n"
    loss = "</s>[INST] ok é\n"
    assert found[1].n_turns == 4 and found[1].loss_chars == len(loss)
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert found[None].loss_chars == 4


def test_a_long_conversation_is_encoded_in_parts_and_read_in_order(spark, tokenizer_dir):
    import hashlib

    # Made-up turns: one conversation has most of them.
    said = [(7, n, ("user", "assistant")[n % 2], f"line {n}</s>" * (n % 5)) for n in range(600)] + [(8, 0, "user", "hello")]
    df = spark.createDataFrame(said[::-1], "conv_id int, turn int, role string, text string")
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    formatted = chat_format.format_conversations(df, file)
    found = {r.conv_id: r for r in chat_format.conversation_digests(formatted, file).collect()}
    whole = "".join(f"{role}\n{text}\n" for c, _, role, text in said if c == 7)
    assert found[7].n_turns == 600 and found[7].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[8].n_turns == 1 and found[8].loss_chars == 0
    assert formatted.where("position < 0").count() == 2
