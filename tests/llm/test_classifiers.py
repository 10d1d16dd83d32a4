"""Test the three classifiers against reference formulas, on held-out texts and on edge cases."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import language, runs
from feedgauge.llm.convnet import ConvNet
from feedgauge.llm.language import LanguageModel, NgramSets
from feedgauge.llm.quality import FEATURE_NAMES, QualityModel, extract_text_features
from feedgauge.llm.samples import (
    balanced_sample,
    clean_binary_labels,
    get_text_metadata,
)
from feedgauge.llm.toxicity import (
    ToxicityModel,
    flag_by_language,
    fit_language_thresholds,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows, get_physical_plan, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def collect_in_id_order(df, column: str) -> list:
    return df.orderBy("doc_id").toArrow()[column].to_pylist()


@pytest.fixture
def labels(frame):
    return lambda values: frame(
        [(i, value, value) for i, value in enumerate(values)], LABELS_SCHEMA
    )


def test_cleans_null_duplicate_and_conflicting_labels(frame):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 7), (None, 1)]
    actual = clean_binary_labels(
        frame(rows, "doc_id bigint, toxic int"), "doc_id", "toxic"
    )
    assert_same_rows(actual, [(1, 1), (3, 0)])


def test_sample_is_bounded_balanced_and_order_independent(documents):
    texts = (
        [f"text {i:04}" for i in range(600)] + ["hot copy"] * 400 + ["x" * 999, None]
    )
    docs = documents(texts, lang=["rare"] * 10 + ["common"] * 992)

    def sample(df, max_rows: int, max_bytes: int) -> pa.Table:
        metadata = get_text_metadata(df, "text", label="lang")
        return balanced_sample(df, "text", metadata, max_rows, max_bytes)

    sampled = sample(docs, 40, 9000)
    assert len(set(sampled["text"].to_pylist())) == 40
    assert sampled["label"].to_pylist().count("rare") == 10
    assert sample(docs.repartition(7), 1000, 180).equals(sampled.slice(0, 20))


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    "known, expected", [([], 0.5), ([1, 1], 0.75), ([0, 1, 0, 1], None)]
)
def test_scores_are_valid_with_edge_case_rows_and_few_labels(
    documents, labels, model, known, expected
):
    fitted = model.fit(documents(EDGE_CASE_TEXTS[::-1]), labels(known))
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000), "x" * 10**6] * 2
    scored = fitted.score(documents(texts, [None, 1] * 10, Score=texts, point=texts))
    assert scored.columns == ["doc_id", "text", "point", "score"]
    scores = [row.score for row in scored.collect()]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[:10] == pytest.approx(
        scores[10:]
    )
    assert expected is None or scores == pytest.approx([expected] * len(texts))
    assert rows_of(fitted.score(documents([]))) == []


class TestQuality:
    @staticmethod
    def corpus(first_seed: int, size: int) -> tuple[list[str], list[int]]:
        """Generate labelled synthetic prose, deliberately corrupting three of every eight texts."""
        texts = []
        for seed in range(first_seed, first_seed + size):
            text = generate_prose(seed, 20 + seed * 37 % 300)
            corrupted = [
                text.upper(),
                " ### ".join(text.split()),
                f"{text.split()[0]} " * 90,
            ]
            texts.append(corrupted[seed % 8] if seed % 8 < 3 else text)
        return texts, [
            int(seed % 8 >= 3) for seed in range(first_seed, first_seed + size)
        ]

    def test_features_match_hand_computed_values(self):
        features = extract_text_features(
            pa.array(["go go", "go go go go\nNOW, 42 #", None])
        )
        lengths = {"words": 7, "word_length": 15 / 7, "line_length": 3.5}
        ratios = {
            "capitals": 3 / 15,
            "digits": 2 / 15,
            "punctuation": 1 / 15,
            "symbols": 1 / 15,
        }
        ratios |= dict.fromkeys(["repeated_words", "top_word", "doubled_words"], 3 / 7)
        ratios["repeated_triples"] = 1 / 7
        expected = {name: math.log1p(value) for name, value in lengths.items()}
        expected |= {
            name: math.asin(math.sqrt(value)) for name, value in ratios.items()
        }
        assert dict(zip(FEATURE_NAMES, features[1])) == pytest.approx(expected)
        assert not features[2].any()

    def test_scores_match_regularized_discriminant_analysis(self, documents, labels):
        (train_texts, train_labels), (test_texts, test_labels) = self.corpus(
            0, 120
        ), self.corpus(500, 80)
        model = QualityModel.fit(
            documents(train_texts), labels(train_labels), pooling=0.3, shrinkage=0.2
        )
        scores = collect_in_id_order(model.score(documents(test_texts)), "score")

        x_train = extract_text_features(pa.array(train_texts))
        x_test = extract_text_features(pa.array(test_texts))
        x_by_class = [x_train[np.array(train_labels) == label] for label in (0, 1)]
        pooled_cov = sum(
            len(x_class) * np.cov(x_class.T, bias=True) for x_class in x_by_class
        ) / len(x_train)
        discriminants = []
        for x_class in x_by_class:
            blended_cov = 0.7 * np.cov(x_class.T, bias=True) + 0.3 * pooled_cov
            covariance = 0.8 * blended_cov + 0.2 * np.diag(x_train.var(axis=0) + 1e-4)
            deviations = x_test - x_class.mean(axis=0)
            mahalanobis_sq = (deviations @ np.linalg.inv(covariance) * deviations).sum(
                axis=1
            )
            discriminants.append(
                math.log(len(x_class) + 1)
                - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
            )
        assert scores == pytest.approx(
            1 / (1 + np.exp(discriminants[0] - discriminants[1])), rel=1e-6
        )
        assert [int(score >= 0.5) for score in scores] == test_labels


class TestToxicity:
    # Synthetic placeholder words used instead of real insults.
    INSULTS = ["zorg", "blarg", "snurf"]

    def corpus(self, first_seed: int, size: int) -> tuple[list[str], list[int]]:
        texts, rng = [], random.Random(first_seed)
        for seed in range(first_seed, first_seed + size):
            keyword = rng.choice(self.INSULTS) if seed % 4 == 0 else "fine"
            prefix = generate_prose(seed, rng.randrange(99))
            texts.append(f"{prefix} {keyword} {generate_prose(seed + 9000, 50)}")
        return texts, [
            int(seed % 4 == 0) for seed in range(first_seed, first_seed + size)
        ]

    def test_detects_insults_in_held_out_texts_and_at_end_of_long_text(
        self, documents, labels
    ):
        (train_texts, train_labels), (test_texts, test_labels) = self.corpus(
            0, 300
        ), self.corpus(1000, 100)
        model = ToxicityModel.fit(documents(train_texts), labels(train_labels))
        long_text = generate_prose(5000, 100_000)
        scored = model.score(documents([*test_texts, long_text, f"{long_text} ZORG!"]))
        assert [
            int(score >= 0.7) for score in collect_in_id_order(scored, "score")
        ] == [*test_labels, 0, 1]

    def test_wide_filters_learn_word_order(self):
        rng = np.random.default_rng(0)
        targets = np.arange(1200) % 2
        sequences = [
            np.insert(rng.integers(3, 20, 6), 3, [2 - y, 1 + y]) for y in targets
        ]
        sequences = [runs.mix64(sequence.astype(np.uint64)) for sequence in sequences]
        net = ConvNet.train(sequences[:1000], targets[:1000], buckets=4096)
        scores = net.probabilities(np.concatenate(sequences[1000:]), 8 * np.arange(201))
        assert ((scores >= 0.7) == targets[1000:]).all()

    def test_gradients_match_finite_differences(self):
        rng = np.random.default_rng(1)
        shapes = [(30, 3), (2, 1, 3), (2, 3, 3), 4, 4, 1]
        embeddings, narrow, wide, *other_params = [
            rng.normal(0, 0.5, shape) for shape in shapes
        ]
        net = ConvNet(embeddings, [narrow, wide], *other_params)
        hashes = runs.mix64(np.arange(1, 13, dtype=np.uint64))
        offsets = np.array([0, 5, 5, 6, 12])
        targets = np.array([1, 0, 1, 0])
        dense_grads, row_indices, row_grads = net.gradients(hashes, offsets, targets)
        embedding_grads = np.zeros_like(embeddings)
        np.add.at(embedding_grads, row_indices, row_grads)

        def compute_loss() -> float:
            return -np.log(
                np.abs(1 - targets - net.probabilities(hashes, offsets))
            ).sum()

        for param, grad in zip(
            [embeddings, narrow, wide, *other_params], [embedding_grads, *dense_grads]
        ):
            step = rng.normal(0, 1e-7, param.shape)
            loss_before = compute_loss()
            param += step
            assert compute_loss() - loss_before == pytest.approx(
                (step * grad).sum(), rel=1e-3
            )

    def test_selects_optimal_threshold_closest_to_default_per_language(
        self, frame, labels
    ):
        scores_by_lang = {
            "timid": (0.1, 0.415),
            "eager": (0.825, 0.95),
            "fine": (0.1, 0.9),
            None: (0, 0.2),
        }
        rows = [
            (lang, scores[n % 2])
            for lang, scores in scores_by_lang.items()
            for n in range(10)
        ]
        rows += [("scarce", 0.1), ("scarce", 0.2)]
        rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
        scored = frame(rows_with_ids, "doc_id bigint, lang string, score double")
        thresholds = fit_language_thresholds(scored, labels([0, 1] * 21))
        assert_same_rows(thresholds, [("timid", 0.41), ("eager", 0.83), ("fine", 0.7)])
        flagged = collect_in_id_order(flag_by_language(scored, thresholds), "flagged")
        assert flagged == [False, True] * 15 + [False] * 12


class TestLanguage:
    # Syllables for synthetic languages. The first two languages share half of their syllables.
    SYLLABLES = {
        "aa": "ka lo mi ren tu sha",
        "bb": "ka lo mi ör sch ein",
        "cc": "да ни ко жу 語",
    }

    def corpus(self, first_seed: int, size: int) -> tuple[list[str], list[str]]:
        seeds = range(first_seed, first_seed + size)
        languages = [list(self.SYLLABLES)[seed % 3] for seed in seeds]
        texts = [
            generate_prose(s, 4 + s % 60, self.SYLLABLES[lang])
            for s, lang in zip(seeds, languages)
        ]
        return texts, languages

    def test_predicts_held_out_edge_case_and_long_texts(self, documents):
        (train_texts, train_labels), (test_texts, test_labels) = self.corpus(
            0, 150
        ), self.corpus(500, 90)
        train_docs = documents(
            [*train_texts, "12 !", None, "ka"],
            lang=[*train_labels, "digits", "aa", None],
        )
        model = LanguageModel.fit(train_docs, landmarks=30)
        assert model.languages == list(self.SYLLABLES)
        texts = [
            *test_texts,
            generate_prose(0, 100_000, self.SYLLABLES["bb"]).upper(),
            None,
            "",
            " ",
            "1 ?́ 🙂",
        ]
        predicted = model.predict(documents(texts, lang_pred=texts))
        assert collect_in_id_order(predicted, "lang_pred") == [
            *test_labels,
            "bb",
            *["und"] * 4,
        ]
        *confident_scores, a, b, c, d = collect_in_id_order(predicted, "score")
        assert (
            0.5 < min(confident_scores) <= max(confident_scores) <= 1
            and a == b == c == d == 0
        )

    def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(
        self, documents, monkeypatch
    ):
        monkeypatch.setattr(language, "_BLOCK_CELLS", 100)
        train_texts = ["ab, ab", "abc", "cab b", "bca", "cc a", "Bb c"]
        train_labels = list("xxyyzz")
        test_texts = ["ab c", "ccb", "a"]

        def extract_ngrams(text: str) -> set[str]:
            padded = f" {' '.join(text.lower().replace(',', ' ').split())} "
            return {
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            }

        def compute_kernel(queries: list[str]) -> np.ndarray:
            pairs = [
                (extract_ngrams(query), extract_ngrams(text))
                for query in queries
                for text in train_texts
            ]
            return np.reshape(
                [len(a & b) / math.sqrt(len(a) * len(b)) for a, b in pairs], (-1, 6)
            )

        targets = np.repeat(np.eye(3), 2, axis=0)
        scores = compute_kernel(test_texts) @ np.linalg.solve(
            compute_kernel(train_texts) + 0.06 * np.eye(6), targets
        )
        confidences = scores.max(axis=1) / np.maximum(scores, 0).sum(axis=1)
        model = LanguageModel.fit(
            documents(train_texts, lang=train_labels), longest=3, ridge=0.01
        )
        expected_labels = ["xyz"[i] for i in scores.argmax(axis=1)]
        expected = zip([None, 1, 1], test_texts, expected_labels, confidences.tolist())
        assert_same_rows(
            model.predict(documents(test_texts, [None, 1, 1])), expected, tolerance=1e-4
        )

    def test_handles_empty_training_set_and_empty_input(self, documents):
        model = LanguageModel.fit(documents([], lang=[]))
        assert rows_of(model.predict(documents(["word"]))) == [(0, "word", "und", 0.0)]
        assert rows_of(model.predict(documents([]))) == []

    @pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
    @pytest.mark.parametrize("longest", [1, 4, 7])
    def test_ngrams_are_independent_of_adjacent_texts(self, kind, longest):
        def hash_ngrams(text: str | None) -> list[int]:
            codes = [
                language._letter_code(character) for character in f" {text or ''} "
            ]
            if all(code == 32 or code >= language._MARK for code in codes):
                return []
            codes = [
                code
                for code, previous in zip(codes, [0, *codes])
                if not code == previous == 32
            ]
            hashes = set()
            for start in range(len(codes)):
                hash_value = 0
                for code in codes[start : start + longest]:
                    hash_value = (
                        ((hash_value ^ hash_value >> 15) + code)
                        * int(language._MULTIPLIER)
                        % 2**32
                    )
                    hashes.add(hash_value >> 12)
            return sorted(hashes)

        mixed_texts = [
            "a",
            "a",
            *EDGE_CASE_TEXTS,
            generate_prose(0, 2000),
            *self.corpus(0, 60)[0],
            "b",
            "12",
            None,
        ]
        for texts in (mixed_texts, ["a"], [None], ["", "?"]):
            ngram_sets = NgramSets.of(pa.array(texts, kind), longest)
            actual = [
                ngrams.tolist()
                for ngrams in np.split(ngram_sets.grams, ngram_sets.bounds[1:-1])
            ]
            assert actual == [hash_ngrams(text) for text in texts]

    def test_batch_ngrams_are_sorted_without_copying(self):
        texts = pa.array([generate_prose(seed, 400) for seed in range(100)])
        tracemalloc.start()
        try:
            NgramSets.of(texts, 4)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        ngram_bytes = 4 * np.uint32().nbytes * texts.nbytes
        assert peak_bytes < 2 * ngram_bytes

    @pytest.mark.parametrize(
        "count, size", [(0, 1), (50, 1), (5000, 300), (300, 2**20)]
    )
    def test_factorize_assigns_codes_in_order_of_first_appearance(self, count, size):
        values = np.random.default_rng(0).integers(size, size=count, dtype=np.int32)
        uniques, codes = language._factorize(values, size)
        assert uniques.tolist() == list(dict.fromkeys(values.tolist()))
        assert uniques[codes].tolist() == values.tolist()

    def test_matrix_product_handles_batches_of_null_duplicate_and_unknown_texts(self):
        texts = [
            *[None] * 40,
            *EDGE_CASE_TEXTS * 2,
            *self.corpus(0, 50)[0],
            *["ka lo"] * 70,
            "",
        ]
        ngram_sets = NgramSets.of(pa.array(texts), 4)
        vocabulary = np.unique(ngram_sets.grams)[::2]
        columns = np.full(2**20, len(vocabulary), np.int32)
        columns[vocabulary] = np.arange(len(vocabulary))
        # Integer-valued weights keep the sums exact regardless of summation order.
        weights = (
            np.random.default_rng(0)
            .integers(-9, 9, (len(vocabulary) + 1, 3))
            .astype(np.float32)
        )
        weights[-1] = 0
        indices_by_text = np.split(columns[ngram_sets.grams], ngram_sets.bounds[1:-1])
        expected = (
            np.array([weights[indices].sum(axis=0) for indices in indices_by_text])
            * ngram_sets.scales[:, None]
        )
        assert np.array_equal(ngram_sets.times(columns, weights), expected)

    def test_has_letter_checks_prefix_before_full_text(self, spark, documents):
        docs = documents(
            [
                *EDGE_CASE_TEXTS,
                "1 " * 500,
                *["." * offset + "語" for offset in (31, 32, 999)],
            ]
        )
        rows = docs.select(
            language._has_letter(docs.text), docs.text.rlike(r"\p{L}")
        ).collect()
        assert all(actual == expected for actual, expected in rows)
        numbers = spark.range(1).selectExpr("string(id) AS text")
        plan = get_physical_plan(numbers.filter(language._has_letter(numbers.text)))
        assert plan.index("substr") < plan.index(" OR ")
