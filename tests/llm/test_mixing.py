"""Drawing whole documents up to a target."""

from postlens.llm.mixing import mix_sources


def test_long_documents_do_not_end_the_draw(docs_of):
    rows = [(i, "w " * 100, "s") for i in range(1000)] + [(2000 + i, "w " * 100_000, "s") for i in range(5)]
    rows += [(3000, "w " * 70, "s"), (3000, "w " * 30, "s")]
    for seed in range(2):
        mixed = mix_sources(docs_of(rows), share=0.065, seed=seed).toPandas()
        taken = (mixed["mix_size"] * mixed["mix_copies"]).sum()
        assert abs(taken - mixed["mix_target"].iloc[0]) <= 50
        assert mixed[mixed["doc_id"] == 3000]["mix_copies"].nunique() == 1
