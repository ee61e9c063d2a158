"""Description of the survey that the jobs curate.

The survey is the monthly household health survey run during the 2020
pandemic: each raw row is one person's coded answers.  A ``SurveySpec`` names
the source columns the curated store needs, the codebooks that turn codes into
labels, the age bands and the output schemas.  ``SURVEY`` is the preset used
throughout; other coded surveys can be curated with another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# State codes (IBGE numeric code -> two-letter abbreviation), the 27 federative units.
STATE_CODES = {
    "11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO",
    "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB", "26": "PE", "27": "AL",
    "28": "SE", "29": "BA", "31": "MG", "32": "ES", "33": "RJ", "35": "SP", "41": "PR",
    "42": "SC", "43": "RS", "50": "MS", "51": "MT", "52": "GO", "53": "DF",
}

# Household area (V1022).
AREA_CODES = {"1": "Urbano", "2": "Rural"}

# Sex (A003).
SEX_CODES = {"1": "Masculino", "2": "Feminino"}

# Highest education level reached (A005), levels 1 to 7.
EDUCATION_CODES = {
    "1": "Sem instrução",
    "2": "Fundamental incompleto",
    "3": "Fundamental completo",
    "4": "Médio incompleto",
    "5": "Médio completo",
    "6": "Superior incompleto",
    "7": "Superior completo",
}

# Answer codes shared by every yes/no question: yes, no, does not know, not recorded.
ANSWER_CODES = {"1": "Sim", "2": "Não", "3": "Não sabe", "9": "Ignorado"}

YES = "Sim"
NO = "Não"

# Yes/no questions: source column -> curated column.
SYMPTOM_QUESTIONS = {
    "B0011": "febre",
    "B0012": "tosse",
    "B0014": "dificuldade_respirar",
    "B00111": "perda_olfato_paladar",
    "B0019": "fadiga",
}
CARE_QUESTIONS = {
    "B002": "procurou_atendimento",
    "B0043": "atendimento_sus_hospital",
    "B0046": "atendimento_priv_hospital",
    "B005": "internacao",
    "B006": "sedado_entubado",
}
BENEFIT_QUESTIONS = {
    "D0051": "auxilio_emergencial",
    "D0061": "seguro_desemprego",
    "D0031": "bolsa_familia",
}

# Age bands: upper bounds (exclusive) and labels; the last band has no upper bound.
AGE_EDGES = (15, 25, 40, 60)
AGE_LABELS = ("0-14", "15-24", "25-39", "40-59", "60+")

# Respondent identity in the raw files: sampling unit, household in unit, person number.
RESPONDENT_KEY = ("UPA", "V1008", "A001")
HOUSEHOLD_KEY = ("UPA", "V1008")

PARTITION_COLUMNS = ("ano", "mes", "uf_sigla")

# Serving table text widths in characters (the relational DDL's varchar sizes).
SERVING_WIDTHS = {
    "situacao_domicilio": 20,
    "sexo": 15,
    "escolaridade": 40,
    "faixa_idade": 10,
    "febre": 15,
    "tosse": 15,
    "dificuldade_respirar": 15,
    "perda_olfato_paladar": 20,
    "fadiga": 15,
    "procurou_atendimento": 30,
    "atendimento_sus_hospital": 30,
    "atendimento_priv_hospital": 30,
    "internacao": 15,
    "sedado_entubado": 15,
    "auxilio_emergencial": 20,
    "seguro_desemprego": 20,
    "bolsa_familia": 20,
    "uf_sigla": 2,
}


@dataclass(frozen=True)
class SurveySpec:
    """Everything the curation job needs to know about one coded survey."""

    # variable -> (target column, {code: label})
    codebooks: dict[str, tuple[str, dict[str, str]]]
    age_source: str = "A002"
    age_target: str = "faixa_idade"
    age_edges: tuple[int, ...] = AGE_EDGES
    age_labels: tuple[str, ...] = AGE_LABELS
    partition_columns: tuple[str, ...] = PARTITION_COLUMNS
    label_order: tuple[str, ...] = field(default=())

    @property
    def wanted(self) -> list[str]:
        """Source columns the curated store is derived from, in reading order."""
        order = ["UF", "V1022", "A003", "A005", self.age_source]
        rest = [v for v in self.codebooks if v not in order]
        return [v for v in order if v in self.codebooks or v == self.age_source] + rest

    @property
    def targets(self) -> dict[str, str]:
        return {v: t for v, (t, _) in self.codebooks.items()}

    @property
    def label_columns(self) -> list[str]:
        """The curated label columns after the partition columns."""
        return list(self.label_order)

    @property
    def curated_columns(self) -> list[str]:
        return ["ano", "mes", "uf_sigla", *self.label_columns]

    @property
    def serving_columns(self) -> list[str]:
        return [*self.label_columns, "ano", "mes", "uf_sigla"]

    def curated_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, T.IntegerType() if c in ("ano", "mes") else T.StringType())
             for c in self.curated_columns]
        )

    def serving_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, T.IntegerType() if c in ("ano", "mes") else T.StringType())
             for c in self.serving_columns]
        )

    def codebook_rows(self) -> list[tuple[str, str, str, str]]:
        """The codebooks as (variable, code, label, target_column) rows."""
        return [
            (variable, code, label, target)
            for variable, (target, codes) in self.codebooks.items()
            for code, label in codes.items()
        ]


def _survey() -> SurveySpec:
    books: dict[str, tuple[str, dict[str, str]]] = {
        "UF": ("uf_sigla", STATE_CODES),
        "V1022": ("situacao_domicilio", AREA_CODES),
        "A003": ("sexo", SEX_CODES),
        "A005": ("escolaridade", EDUCATION_CODES),
    }
    for questions in (SYMPTOM_QUESTIONS, CARE_QUESTIONS, BENEFIT_QUESTIONS):
        for variable, target in questions.items():
            books[variable] = (target, ANSWER_CODES)
    labels = (
        "situacao_domicilio", "sexo", "escolaridade", "faixa_idade",
        *SYMPTOM_QUESTIONS.values(), *CARE_QUESTIONS.values(), *BENEFIT_QUESTIONS.values(),
    )
    return SurveySpec(codebooks=books, label_order=labels)


SURVEY = _survey()

# The 18 raw columns the curated store reads.
WANTED_COLUMNS = SURVEY.wanted
# The 20 curated columns in store order, and the serving order.
CURATED_COLUMNS = SURVEY.curated_columns
SERVING_COLUMNS = SURVEY.serving_columns
LABEL_COLUMNS = SURVEY.label_columns
SYMPTOM_COLUMNS = list(SYMPTOM_QUESTIONS.values())
CARE_COLUMNS = list(CARE_QUESTIONS.values())
BENEFIT_COLUMNS = list(BENEFIT_QUESTIONS.values())
