"""Admission model: held-out accuracy on invented responses, and scoring of every row."""

from __future__ import annotations

import random

from quesito.plans import model
from quesito.spec import CURATED_COLUMNS


def invented_responses(spark, n=4000, seed=3):
    # Made-up responses in which fever and breathing trouble drive admission.
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        fever = rng.random() < 0.3
        breath = rng.random() < 0.2
        p = 0.05 + 0.4 * fever + 0.45 * breath
        admitted = rng.random() < p
        row = {c: None for c in CURATED_COLUMNS}
        row.update(ano=2020, mes=7, uf_sigla=rng.choice(["SP", "RJ", None]),
                   febre="Sim" if fever else "Não", dificuldade_respirar="Sim" if breath else "Não",
                   tosse=rng.choice(["Sim", "Não", None]), sexo=rng.choice(["Masculino", "Feminino"]),
                   faixa_idade=rng.choice(["0-14", "25-39", "60+", "60 anos ou mais"]),
                   internacao=rng.choice(["Sim", "Não"]) if rng.random() < 0.05 else ("Sim" if admitted else "Não"))
        if rng.random() < 0.1:
            row["internacao"] = None
        rows.append(tuple(row[c] for c in CURATED_COLUMNS))
    schema = ", ".join(f"{c} int" if c in ("ano", "mes") else f"{c} string" for c in CURATED_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_held_out_auc_beats_chance_clearly(spark):
    assert model.held_out_auc(invented_responses(spark)) > 0.75


def test_every_response_is_scored(spark, small):
    from quesito.sources import tables

    cur = tables.curated_answers(spark, small)
    scored = model.admission_risk(cur)
    assert scored.count() == cur.count()
    probs = [r[0] for r in scored.select("admission_probability").collect()]
    assert all(p is not None and 0.0 <= p <= 1.0 for p in probs)
    assert scored.columns == [*CURATED_COLUMNS, "admission_probability"]


def test_no_answered_admissions_gives_null_scores(spark, small):
    from pyspark.sql import functions as F

    from quesito.sources import tables

    cur = tables.curated_answers(spark, small).withColumn("internacao", F.lit(None).cast("string"))
    scored = model.admission_risk(cur)
    assert scored.filter(F.col("admission_probability").isNotNull()).count() == 0
    assert scored.count() == cur.count()


def test_scores_the_odd_tables(spark, odd):
    from quesito.sources import tables

    cur = tables.curated_answers(spark, odd)
    assert model.admission_risk(cur).count() == cur.count()
