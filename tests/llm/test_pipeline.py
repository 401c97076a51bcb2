"""End-to-end tests of the corpus pipeline on synthetic data. The toxic term is a made-up word."""

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from ratemill.llm.bpe import resolve_tokenizer_path
from ratemill.llm.token_ids import DEFAULT_TOKENIZER
from tests.llm.support import TextGenerator, write_corpus


def test_pipeline_applies_each_filter_and_encodes_clean_documents(spark, tmp_path):
    generator = TextGenerator()
    clean = [generator.text(150) for _ in range(150)] + [generator.text(20_000)]
    question = generator.text(30)
    toxic = [f"{generator.text(70)} grobnik {generator.text(70)}" for _ in range(40)]
    low_quality = ["### ".join(generator.words(150)), "", None]
    duplicates = [clean[0], generator.edited(clean[1], 2)]
    contaminated = [f"{generator.text(100)} {question}"]
    rows = [
        (n, text, "aa")
        for n, text in enumerate(
            clean + toxic + low_quality + duplicates + contaminated
        )
    ]
    null_id_text = generator.text(150)
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[2], (None, null_id_text)],
        labels=[(n, 1, int(rows[n][1] in toxic)) for n in range(20, 185)],
        benchmark=[(1, question)],
    )
    documents = pq.read_table(tmp_path / "documents.parquet")
    for conflicting_column in ("row", "score", "digest", "n_words", "token_ids"):
        documents = documents.append_column(conflicting_column, documents["lang"])
    pq.write_table(documents, tmp_path / "documents.parquet")

    encoded = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(DEFAULT_TOKENIZER)))
    expected = {
        n: tokenizer.encode(text).ids
        for n, text in [*enumerate(clean), (None, null_id_text)]
    }
    assert {row.doc_id: row.token_ids for row in encoded} == expected
    assert len(encoded) == len(expected)
    assert all(row.decoded == tokenizer.decode(row.token_ids) for row in encoded)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
