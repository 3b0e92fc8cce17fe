import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import vocabulary, words
from logweir.llm.vocabulary import Vocabulary
from tests.llm import models

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "😀",
    "7",
    "'s",
    "!",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a b ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_batch_word_splitting_matches_per_text_reference(texts):
    batch = pa.array(["left out", *texts])[1:]
    tokenized = words.split_words(batch)
    assert [
        tokenized.vocabulary.take(word_ids).to_pylist() for word_ids in tokenized
    ] == list(map(models.words_of, texts))
    repetition_counts = zip(
        words.count_lines_and_duplicates(batch)[1],
        words.count_repeated_ngram_words(tokenized),
    )
    assert list(repetition_counts) == [models.base_counts(text)[3:5] for text in texts]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, file_name):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 20)
    shared_vocab = Vocabulary(spark, file_name)

    @given(TEXTS)
    @settings(deadline=None, database=None, max_examples=400)
    def assert_encodings_match(texts):
        expected = [
            models.tokenizer().encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids.tolist() for ids in shared_vocab.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_encodings_match()


def test_slices_are_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 4)
    texts = pa.array(["ab", "", "cd", "efghijklm", "n"])
    assert [texts[span].to_pylist() for span in words.iter_bounded_slices(texts)] == [
        ["ab", "", "cd"],
        ["efghijklm"],
        ["n"],
    ]
