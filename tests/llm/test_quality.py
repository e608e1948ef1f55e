import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    make_numbered_words,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, rows, settings
from voltmart.llm.quality import evaluate_quality
from voltmart.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from voltmart.llm.text_statistics import with_text_statistics


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "b\t",
        "\n",
        "😀#\xa0 ",
        "\r\n",
        "\v",
        "\x1c\x85 ",
    ]
    texts = [
        "a " * 8,
        "a " * 9,
        *("".join(rng.choices(parts, k=length)) for length in range(200)),
    ]
    actual = records(with_text_statistics(create_documents_df(spark, enumerate(texts))))
    assert len({row["n_repeat_words"] for row in actual}) > 10
    for row in actual:
        assert reference_quality_metrics(row["text"]).items() <= row.items(), repr(
            row["text"]
        )


def test_robust_covariance_tolerates_20_percent_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300, 0], [300, 400, 0], [0, 0, 100]])
    samples = np.vstack(
        [
            rng.multivariate_normal([5, -5, 0], covariance, 4000),
            rng.normal(0, 3, (1000, 3)),
        ]
    )
    samples[4000:] += [70, -70, 0]
    points = [("tainted", point) for point in samples.tolist()] + [
        ("pure", point) for point in samples[:4000].tolist()
    ]
    points += [("constant", [1.0, 2.0, 3.0])] * 5
    models_df = fit_robust_covariance(
        table(spark, points, "scope string, point array<double>"), 3
    )
    models = {
        row["scope"]: (row["center"], np.reshape(row["precision"], (3, 3)))
        for row in records(models_df)
    }

    assert np.linalg.inv(models["pure"][1]) == pytest.approx(covariance, abs=35)
    assert models["constant"][0] == pytest.approx([1, 2, 3]) and models["constant"][
        1
    ] == pytest.approx(np.eye(3))
    center, precision = models["tainted"]
    is_outlier = np.einsum(
        "ni,ij,nj->n", samples - center, precision, samples - center
    ) > chi_square_quantile(0.999, 3)
    assert center == pytest.approx([5, -5, 0], abs=2)
    assert is_outlier[4000:].all() and is_outlier[:4000].mean() < 0.002


def test_flags_outliers_relative_to_language_and_source(spark):
    # Synthetic texts, corrupted on purpose.
    corrupted_texts = [
        generate_text(1, 200).upper(),
        generate_text(2, 200).replace(" ", " | "),
        generate_text(3, 200).replace(" ", "### "),
    ]
    tabular_texts = [generate_text(seed, 100).replace(" ", " | ") for seed in range(60)]
    cases = [
        *(
            (generate_text(seed, 20 + seed**2 // 10), "en", "web", True, "source")
            for seed in range(300)
        ),
        *((text, "en", "web", False, "source") for text in corrupted_texts * 10),
        *((text, "xx", "tables", True, "source") for text in tabular_texts),
        (generate_text(5, 100), "xx", "tables", False, "source"),
        (generate_text(6, 100), "en", None, True, "language"),
        (corrupted_texts[0], "en", "rare", False, "language"),
        (generate_text(7, 100), None, None, True, "corpus"),
    ]
    with settings(spark, LARGE_TABLE_CONF):
        quality_df = evaluate_quality(
            create_documents_df(
                spark, [(doc_id, *row[:3]) for doc_id, row in enumerate(cases)]
            )
        )
        assert rows(quality_df, "doc_id", "kept", "peers") == [
            (doc_id, *row[3:]) for doc_id, row in enumerate(cases)
        ]


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark):
    def make_text_with_repeat(num_filler_words):
        return " ".join(
            [
                *make_numbered_words("a", 9),
                *make_numbered_words("b", num_filler_words),
                *make_numbered_words("a", 9),
            ]
        )

    texts = [
        None,
        "",
        generate_text(0, 19),
        generate_text(0, 20),
        make_text_with_repeat(42),
        make_text_with_repeat(41),
        generate_text(1, 100_000),
    ]
    corpus_df = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(texts), (None, None, None, None), (1, "")]
        )
    )
    actual = rows(
        evaluate_quality(corpus_df),
        "doc_id",
        "n_words",
        "base_failed",
        "group",
        "kept",
        "distance",
    )
    assert [row[:4] for row in actual] == [
        (doc_id, num_words, failed, "extra")
        for doc_id, num_words, failed in [
            (None, 0, True),
            (0, 0, True),
            (1, 0, True),
            (1, 0, True),
            (2, 19, True),
            (3, 20, False),
            (4, 60, False),
            (5, 59, True),
            (6, 100_000, False),
        ]
    ]
    assert {row[4:] for row in actual if row[2]} == {(False, None)}


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()
