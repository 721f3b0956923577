"""The default specification of the lake: census topics and years, registries and their field maps.

Everything here is a parameter of the jobs; these values describe the census, transfer and
sanctions sources the lake was designed for.
"""

from __future__ import annotations

from dataclasses import dataclass

# Census years compared by the gold tables (earlier census first).
CENSUS_YEARS = (2010, 2022)

# Census topic of each fact table, as it appears in the raw file names census_<year>_<topic>.json.
CENSUS_TOPICS = {
    "dim_municipalities": "pop",
    "fact_population": "pop",
    "fact_sanitation": "sanitation",
    "fact_literacy": "literacy",
    "fact_income": "income",
}

# Monthly transfer files: federal_transfers_YYYY_MM.json (yearly files and .meta.json sidecars are not data).
MONTHLY_FILE_PATTERN = r"federal_transfers_([0-9]{4})_([0-9]{2})\.json$"

# Value used when a transfer names no type.
DEFAULT_TRANSFER_TYPE = "FEDERAL_TRANSFER"

# Key on which repeated transfers collapse (the municipality is not part of it).
TRANSFER_KEY = ("year", "month", "transfer_type", "transfer_amount")

# Page cap of paged API downloads.
MAX_PAGES = 1000


@dataclass(frozen=True)
class RegistryFields:
    """Where each harmonized sanctions column comes from in one registry's records."""

    entity: str
    tax_id: str
    sanction_type: str
    start_date: str
    end_date: str | None
    agency: str


# Field names per sanctions registry.
REGISTRY_FIELDS = {
    "CEIS": RegistryFields("sancionado", "cpfCnpjSancionado", "tipoSancao", "dataInicioSancao", "dataFimSancao", "orgaoSancionador"),
    "CNEP": RegistryFields("sancionado", "cpfCnpjSancionado", "tipoSancao", "dataInicioSancao", "dataFimSancao", "orgaoSancionador"),
    "CEAF": RegistryFields("nome", "cpf", "tipoPunicao", "dataPublicacao", "dataFimPunicao", "orgao"),
    "CEPIM": RegistryFields("convenente", "cnpjEntidade", "motivoImpedimento", "dataReferencia", None, "orgaoConcedente"),
}

# Sanction record fields holding the state, in order of preference.
STATE_FIELDS = ("ufSancionado", "uf")


@dataclass(frozen=True)
class Label:
    """How an object-or-text field is reduced to a label: preferred keys and a maximum length."""

    keys: tuple[str, ...]
    max_length: int


ENTITY_LABEL = Label(("nome", "razaoSocial"), 500)
SANCTION_TYPE_LABEL = Label(("descricao", "nome"), 200)
AGENCY_LABEL = Label(("nome", "sigla"), 200)

# Region treated as the baseline of the regression (no dummy column).
BASELINE_REGION_CODE = "3"

