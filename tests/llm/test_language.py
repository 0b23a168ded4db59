"""Languages of documents that were held out of training."""

from quarry.llm import language


def test_held_out_documents_are_told_right(spark, sf001):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in language.language_id_job(spark, sf001).where("held_out").collect() if known[r.doc_id] and r.lang_pred != "und"]
    assert len(found) > 100 and sum(r.lang_pred == known[r.doc_id] for r in found) >= 0.99 * len(found)
