"""Tests for the longest-match WordPiece automaton against a naive greedy search."""

from hypothesis import given, settings
from hypothesis import strategies as st

from allotment.llm.queries import WORD_PIECES, get_tokenizer_path
from allotment.llm.token_counts import PieceAutomaton, Vocabulary, count_tokens
from tests.compare import collect_sorted_tuples
from tests.inputs import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Doc,
    TextGenerator,
    make_edge_case_df,
    make_docs,
    words,
)


def count_greedy_tokens(word: bytes, vocabulary: Vocabulary) -> int:
    n_tokens = 0
    while word or not n_tokens:
        candidates = vocabulary.inner if n_tokens else vocabulary.first
        length = next(
            (n for n in range(min(len(word), 64), -1, -1) if word[:n] in candidates),
            None,
        )
        if length is None:
            return 0
        word, n_tokens = word[length:], n_tokens + 1
    return n_tokens


def byte_strings(min_size: int, max_size: int):
    return st.text("abc", min_size=min_size, max_size=max_size).map(str.encode)


@settings(max_examples=500, deadline=None)
@given(
    st.frozensets(byte_strings(0, 5)),
    st.frozensets(byte_strings(1, 4), min_size=3),
    st.lists(byte_strings(1, 14), min_size=5),
)
def test_automaton_agrees_with_greedy_longest_match(
    initial_pieces, continuation_pieces, sample_words
):
    vocabulary = Vocabulary(initial_pieces, continuation_pieces)
    automaton = PieceAutomaton(vocabulary)
    assert [automaton.count(word) for word in sample_words] == [
        count_greedy_tokens(word, vocabulary) for word in sample_words
    ]


def test_untokenizable_word_counts_as_one_unknown_token(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    docs_df = frame(
        spark, [(1, "abcdz abcd a"), (2, None)], "doc_id BIGINT, text STRING"
    )
    assert collect_sorted_tuples(
        count_tokens(docs_df, Vocabulary.load(str(tmp_path / "vocab.txt")))
    ) == [(1, 3, 6, 1), (2, 0, 0, 0)]


def test_counts_tokens_with_real_vocabulary(spark):
    vocabulary = Vocabulary.load(get_tokenizer_path(WORD_PIECES))
    docs = make_docs([TextGenerator(10).text(2_000), *EDGE_CASE_TEXTS])
    docs = [Doc(None, "no id"), *sorted(docs + docs[:1], key=lambda doc: doc.doc_id)]
    expected = [
        (
            doc.doc_id,
            len(words(doc.text)),
            sum(
                count_greedy_tokens(word.encode(), vocabulary)
                for word in words(doc.text)
            ),
            0,
        )
        for doc in docs
    ]
    assert (
        collect_sorted_tuples(
            count_tokens(make_edge_case_df(spark, docs, repeats=False), vocabulary)
        )
        == expected
    )
