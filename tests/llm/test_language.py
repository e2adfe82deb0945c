"""Tests for Viterbi decoding and language identification, using three synthetic languages in two scripts."""

from collections import Counter
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pytest

from epitally.llm.language import LanguageModel, viterbi_decode, identify_languages
from epitally.llm.words import Words
from tests.compare import collect_sorted_rows
from tests.llm.texts import SYLLABLES, make_documents, random_words


@pytest.fixture(scope="module")
def model(spark):
    rng, languages = Random(7), list(SYLLABLES) * 10
    texts = [" ".join(random_words(rng, 50, language)) for language in languages]
    return LanguageModel.fit(
        make_documents(spark, [*texts, "x", None], lang=[*languages, None, "dd"])
    )


@pytest.mark.parametrize("penalty", [0.0, 1.0, 4.0, 100.0])
def test_viterbi_matches_brute_force(penalty):
    offsets = np.array([0, 7, 7, 8, 13, 21, 23])
    scores = np.random.default_rng(8).normal(0, 2, (offsets[-1], 3))
    actual = viterbi_decode(scores, np.arange(offsets[-1]), offsets, penalty)
    for start, stop in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        switches = (paths[:, 1:] != paths[:, :-1]).sum(axis=1)
        totals = scores[np.arange(start, stop), paths].sum(axis=1) - penalty * switches
        assert actual[start:stop].tolist() == paths[totals.argmax()].tolist()


def compute_reference_ngrams(word: str) -> list[str]:
    padded = f"^^^{word} "
    return [
        padded[end - n : end] for end in range(4, len(padded) + 1) for n in (1, 2, 3, 4)
    ]


def compute_reference_scores(word: str, profiles: list[Counter]) -> np.ndarray:
    """Return the word's score per language, assuming languages in the same script share all letters."""
    ngrams = compute_reference_ngrams(word)
    frequencies = np.array(
        [[profile[ngram] / profile.total() for profile in profiles] for ngram in ngrams]
    )
    background = frequencies.mean(axis=1, keepdims=True) + 2**-17
    scores = np.log(frequencies + 0.02 * background).sum(axis=0) / 4
    has_script = np.array([word[0] in profile for profile in profiles])
    return np.where(
        has_script, np.maximum(scores - scores[has_script].max(), -6), -np.inf
    )


def test_predictions_match_brute_force(spark):
    rng, penalty = Random(12), 1.5
    letters = {"aa": "aaako", "bb": "akkoo", "cc": "да"}
    languages = list(letters)

    def make_word(language: str) -> str:
        return "".join(rng.choices(letters[language], k=rng.randint(2, 6)))

    training_words = [
        [make_word(language) for _ in range(400)] for language in languages
    ]
    profiles = [
        Counter(ngram for word in words for ngram in compute_reference_ngrams(word))
        for words in training_words
    ]
    texts = [
        list(map(make_word, rng.choices(languages, (4, 4, 1), k=1 + n % 7)))
        for n in range(40)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        scores = np.array([compute_reference_scores(word, profiles) for word in words])
        paths = np.array(list(product(range(len(languages)), repeat=len(words))))
        switches = (paths[:, 1:] != paths[:, :-1]).sum(axis=1)
        path = paths[
            (scores[range(len(words)), paths].sum(axis=1) - penalty * switches).argmax()
        ]
        top_state = np.bincount(path).argmax()
        likelihoods = np.exp(scores[path == top_state].sum(axis=0))
        score = (path == top_state).mean() * likelihoods[top_state] / likelihoods.sum()
        spans = [languages[state] for state, _ in groupby(path)]
        expected.append(
            (doc_id, languages[top_state], pytest.approx(score, abs=1e-4), spans)
        )

    model = LanguageModel.fit(
        make_documents(spark, map(" ".join, training_words), lang=languages)
    )
    docs = make_documents(spark, map(" ".join, texts))
    predictions_df = identify_languages(docs, model, switch_penalty=penalty)
    assert (
        collect_sorted_rows(
            predictions_df, "doc_id", "lang_pred", "score", "spans.lang"
        )
        == expected
    )


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    words = Words.of(["Café abцd", "́ 1", "", "हिन्दी"])
    vocabulary = words.vocabulary.to_list()
    assert [vocabulary[code] for code in words.codes] == [
        "café",
        "ab",
        "ц",
        "d",
        "हिन्दी",
    ]
    assert (words.offsets.tolist(), words.starts.tolist()) == (
        [0, 4, 4, 4, 5],
        [0, 6, 8, 9, 0],
    )


def test_detects_spans_in_mixed_language_text(spark, model):
    rng = Random(9)
    first = " ".join([*random_words(rng, 12), "schberung", *random_words(rng, 12)])
    second = " ".join(random_words(rng, 14, "bb"))
    third = "виска"
    docs = make_documents(spark, [f"{first} {second} {third}"])
    ((_, language, score, spans),) = collect_sorted_rows(
        identify_languages(docs, model)
    )
    first_end = len(first)
    second_end = len(first) + 1 + len(second)
    assert spans == [
        (0, first_end, "aa"),
        (first_end + 1, second_end, "bb"),
        (second_end + 1, second_end + 6, "cc"),
    ]
    assert (language, score) == ("aa", pytest.approx(25 / 40))
    assert len(identify_languages(docs, model, switch_penalty=1).first().spans) == 5


def test_unsegmented_scripts_are_weighted_by_length_and_ties_break_by_name(spark):
    rng = Random(11)
    han = "".join(rng.choices("病院市長河橋", k=300))
    latin = " ".join(random_words(rng, 12))
    training_df = make_documents(spark, [han, latin], lang=["zh", "aa"])
    docs = make_documents(spark, [f"{han} {latin}", "病院 kalo"])
    actual = [
        row[:3]
        for row in collect_sorted_rows(
            identify_languages(docs, LanguageModel.fit(training_df))
        )
    ]
    assert actual == [(0, "zh", pytest.approx(150 / 162)), (1, "aa", 0.5)]
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(training_df, max_languages=1)


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 !? ́",
        "病院 です",
        " ".join(random_words(Random(10), 60_000, "bb")),
        "КАЛО",
    ]
    actual = collect_sorted_rows(
        identify_languages(make_documents(spark, texts, [None, 1, 1, 2, 3, 4]), model)
    )
    assert [row[1:3] for row in actual] == [
        *[("und", 0)] * 3,
        ("aa", 0),
        ("bb", 1),
        ("cc", 1),
    ]
    assert model.languages == ["aa", "bb", "cc"]
    untrained = LanguageModel.fit(make_documents(spark, [], lang=[]))
    assert collect_sorted_rows(
        identify_languages(make_documents(spark, ["kalo"]), untrained)
    )[0][1:3] == ("und", 0)
    assert identify_languages(make_documents(spark, []), model).isEmpty()
