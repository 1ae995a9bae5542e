import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm.queries import TOKENIZER_FILE, token_counts
from tallymill.llm.token_counts import MergeTable, TokenCounter, count_tokens
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'s",
        "'LL",
        "'",
        "12",
        "...",
        "aaaaa",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
        "\0",
    ],
    *[
        "the",
        "Word",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "e\N{COMBINING ACUTE ACCENT}",
        "привет",
        "漢字",
        "😀",
        "½",
    ],
]


def tokenizer_file(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_merges_lowest_rank_pair_first_in_each_sequence():
    a, b, c, bc, ab, aa, abc = range(7)
    merge_table = MergeTable([(b, c, bc), (a, b, ab), (a, a, aa), (ab, c, abc)])
    sequences = [[a, b, c], [a], [b], [a, a, a], [a, a, a, a, b], [c, a]]
    lengths = np.array([len(sequence) for sequence in sequences])
    assert merge_table.surviving_symbols(
        np.concatenate(sequences), lengths
    ).tolist() == [2, 1, 1, 2, 3, 2]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)]
    texts += [
        "".join(f"{chr(code)} " for code in range(start, start + 64))
        for start in range(0, 0x3100, 64)
    ]
    counter = TokenCounter(tokenizer_file(name).read_text("utf-8"))
    assert counter.count(
        [text.encode() for text in texts]
    ).tolist() == reference_token_counts(texts, name)


def test_count_tokens_handles_edge_case_rows(frame):
    texts = [None, "", " ", "twice", "twice", make_text(30_000, 1), "ab" * 20_000]
    texts.append(make_text(2000, 2).replace(" ", ""))
    docs_df = with_conflicting_columns(
        frame([(None, text) for text in texts], DOCS_SCHEMA)
    )
    counts_df = count_tokens(docs_df, tokenizer_file())
    assert_rows(
        counts_df.select("text", "n_tokens"), zip(texts, reference_token_counts(texts))
    )
    assert_conflicting_columns_preserved(counts_df)


def test_token_counts_query_matches_reference_tokenizer(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    counts = reference_token_counts([doc.text for doc in docs])
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
    assert_rows(token_counts(spark, f"{data_root}/sf0.001"), expected)


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(tokenizer_file().read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter(json.dumps(config))
