"""The whole training-data pipeline on made-up documents of one source."""

import random

import corpus_pipeline
from formsift.llm.tokens import rank_file, tokenizer


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(3, 5)))
    texts = {i: "\n".join(f"{word()} {word()} {word()}" for _ in range(40)) for i in range(40)}
    notice = "\nThis notice stands below many of the documents"
    rows = {i: t + notice * (i < 5) for i, t in texts.items()} | {40: texts[39], 41: "too short", 42: None}
    table = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows.items()],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    encode, found = tokenizer(rank_file()), {}
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + r["ids"]
    want = {i: t + notice * (i == 0) for i, t in texts.items()}
    assert found == {i: encode(t).tobytes() + b"\2\0\0\0" for i, t in want.items()}
