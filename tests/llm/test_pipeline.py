"""All stages over small made-up tables with odd rows, and every operator over empty tables."""

import corpus_pipeline
import pytest

from viewpulse.llm import jobs

CLEAN = "the quick brown fox jumps over a lazy dog while seven small birds watch from their old wooden fence and sing about spring"
OTHER = "in the harbour of a northern town two fishermen mend their nets before dawn because a storm kept every boat ashore since last friday"
THIRD = "our neighbour grows tomatoes behind the garage and gives most of them away each august when nobody at home can eat another salad"
QUESTION = "which of these four metals is liquid at room temperature and was once used inside glass thermometers by doctors all over europe"
SECRET = "password = hunter2hunter2"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, ids string, component_id long"


@pytest.fixture
def tables(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    def make(texts):
        # Columns named like those that operators make; the last document has nulls everywhere else.
        rows = [(i, t, "en", "web", len(t or ""), "clash", "clash", -1) for i, t in texts]
        write("documents", rows + [(99, None, None, None, None, None, None, None)] * bool(texts), DOCUMENTS)
        write("benchmark", [(1, QUESTION), (2, None), (None, "")] if texts else [], "item_id long, text string")
        write("labels", [(1, 1, 0), (3, 1, 0), (4, 1, 0), (5, 1, 0), (6, None, None)] if texts else [], "doc_id long, quality int, toxic int")
        return scratch

    return make


def test_stages_drop_what_they_should(spark, tables):
    texts = [(1, CLEAN), (2, CLEAN), (3, OTHER), (4, f"{THIRD} {SECRET}"), (5, f"{QUESTION} {THIRD}"), (6, ""), (7, "too short"), (8, None), (9, "a b " * 3000)]
    where = tables(texts)
    docs = jobs.table(spark, where, "documents")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, where)
        assert left.columns == docs.columns
        gone.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()})
    # Texts without words form one group, of which document 6 stays.
    assert gone == [{6, 7, 8, 9, 99}, {2, 8, 99}, {5}, set()]
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, where).collect()}
    assert sorted(result) == [1, 3, 4]
    assert all(r.decodes_exactly and r.n_tokens == len(r.ids) // 4 for r in result.values())
    hidden = corpus_pipeline.hide_secrets(spark, docs, where).where("doc_id = 4").first()
    assert hidden.text == f"{THIRD} [secret]" and hidden.n_chars == len(hidden.text)


def test_one_row_of_each_group_stays(spark, tables):
    where = tables([(1, CLEAN), (1, CLEAN), (2, CLEAN), (None, CLEAN), (None, CLEAN), (None, OTHER), (None, OTHER), (7, THIRD)])
    left = corpus_pipeline.keep_one_of_each(spark, jobs.table(spark, where, "documents").where("text is not null"), where)
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == [("1", CLEAN), ("7", THIRD), ("None", OTHER)]


OPERATORS = [jobs.repeated_text_removal, jobs.near_duplicate_groups, jobs.document_languages, jobs.site_quality, jobs.piece_encoding,
             jobs.document_token_counts, jobs.leaked_benchmark_items, jobs.document_licenses, jobs.document_quality, jobs.document_secrets,
             jobs.stored_token_ids, jobs.fill_in_middle_examples, jobs.benchmark_search]


def test_empty_tables_give_empty_results(spark, tables):
    where = tables([])
    for job in [*OPERATORS, corpus_pipeline.run]:
        assert job(spark, where).count() == 0, job


def test_nulls_in_every_column(spark, tables):
    where = tables([(1, CLEAN), (1, CLEAN), (None, OTHER), (None, None), (5, "")])
    for job in OPERATORS:
        rows = job(spark, where).count()
        assert rows == 6 or job in (jobs.leaked_benchmark_items, jobs.document_licenses, jobs.benchmark_search), (job, rows)
