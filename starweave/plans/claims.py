"""The motor-insurance claims preset: extract layouts and the star schema.

Dimensions are insert-only: a member is added the first time its business key is
seen and never changed afterwards.  Each dimension has an "unknown" member that
facts point to when their key is missing, so no foreign key is ever null.
"""

from __future__ import annotations

from dataclasses import replace

from starweave.operators.dimensions import DateDimensionSpec, DimensionSpec
from starweave.operators.facts import FactSpec

# Extract layouts: file-name prefix and the columns of each delivered file.
LAYOUT_PREFIXES = {
    "claim_payments": "Extraction_Reglement_",
    "claim_reopenings": "Extraction_Reouvertures_",
    "claim_openings": "Extraction_Ouvertures_",
    "claim_closures": "Extraction_Cloture_",
}

# The fifteen source columns the warehouse loads.
LOADED_COLUMNS = (
    "DATESURV", "DATE_OUVERTURE", "DATE_CLOTURE", "ASSURE", "IMMATRICULATION_ASSURE",
    "CODEINTE", "INTERMEDIAIRE", "LIEUSINI", "NUMPOLICE", "CODNATSI", "CODEGARA",
    "MNT_RESERVE", "MNT_REGLEMENT", "MOTIF", "USER_CLOTURE",
)

DIM_DATE = DateDimensionSpec(
    table="dim_date", id_col="date_id", key="date_valeur", unknown="1900-01-01")

DIM_ASSURE = DimensionSpec(
    table="dim_assure", keys=("nom_assure", "immatriculation"),
    sources={"nom_assure": "ASSURE", "immatriculation": "IMMATRICULATION_ASSURE"},
    unknown={"nom_assure": "UNKNOWN", "immatriculation": "UNK"})

DIM_INTERMEDIAIRE = DimensionSpec(
    table="dim_intermediaire", keys=("code_intermediaire",), attributes=("nom_intermediaire",),
    sources={"code_intermediaire": "CODEINTE", "nom_intermediaire": "INTERMEDIAIRE"},
    unknown={"code_intermediaire": "UNKNOWN", "nom_intermediaire": "UNK"})

DIM_LIEU_SURV = DimensionSpec(
    table="dim_lieu_surv", keys=("code_lieusini",), attributes=("libelle_lieu",),
    sources={"code_lieusini": "LIEUSINI", "libelle_lieu": "LIEUSINI"},
    unknown={"code_lieusini": "UNKNOWN", "libelle_lieu": "UNK"})

DIM_POLICE = DimensionSpec(
    table="dim_police", keys=("numero_police",), sources={"numero_police": "NUMPOLICE"},
    unknown={"numero_police": "UNKNOWN"})

# The channel dimension is fed from the claim-nature code, not CANAL.
DIM_CANAL = DimensionSpec(
    table="dim_canal", keys=("libelle_canal",), sources={"libelle_canal": "CODNATSI"},
    unknown={"libelle_canal": "UNKNOWN"})

DIM_GARANTIE = DimensionSpec(
    table="dim_garantie", keys=("code_garantie",), sources={"code_garantie": "CODEGARA"},
    unknown={"code_garantie": "UNKNOWN"})

DIMENSIONS = (DIM_ASSURE, DIM_INTERMEDIAIRE, DIM_LIEU_SURV, DIM_POLICE, DIM_CANAL, DIM_GARANTIE)

FAIT_SINISTRE = FactSpec(
    table="fait_sinistre",
    date_roles={"fk_date_survenance": "DATESURV", "fk_date_ouverture": "DATE_OUVERTURE",
                "fk_date_cloture": "DATE_CLOTURE"},
    dimension_roles={"fk_assure": DIM_ASSURE, "fk_intermediaire": DIM_INTERMEDIAIRE,
                     "fk_lieu_survenance": DIM_LIEU_SURV, "fk_police": DIM_POLICE,
                     "fk_canal": DIM_CANAL, "fk_garantie": DIM_GARANTIE},
    amounts={"montant_reserve": "MNT_RESERVE", "montant_reglement": "MNT_REGLEMENT"},
    texts={"motif_cloture": "MOTIF", "user_cloture": "USER_CLOTURE"},
)

# Business-key columns of a resolved fact, in output order, with the fact role
# and dimension column each comes from.
RESOLVED_KEY_COLUMNS = (
    ("date_survenance", "fk_date_survenance", "date_valeur"),
    ("date_ouverture", "fk_date_ouverture", "date_valeur"),
    ("date_cloture", "fk_date_cloture", "date_valeur"),
    ("nom_assure", "fk_assure", "nom_assure"),
    ("immatriculation", "fk_assure", "immatriculation"),
    ("code_intermediaire", "fk_intermediaire", "code_intermediaire"),
    ("code_lieusini", "fk_lieu_survenance", "code_lieusini"),
    ("numero_police", "fk_police", "numero_police"),
    ("libelle_canal", "fk_canal", "libelle_canal"),
    ("code_garantie", "fk_garantie", "code_garantie"),
)

# The star of claim events: one fact for each payment, opening, closure and reopening.
# Its claims and natures are dimensions of their own, and its channel is the real one.
EVENTS = {"claim_payments": "PAYMENT", "claim_openings": "OPENING", "claim_closures": "CLOSURE",
          "claim_reopenings": "REOPENING"}

# The column that dates each extract's events.
EVENT_DATES = {"claim_payments": "DATESAIS", "claim_openings": "DATE_CREATION_OUVERTURE",
               "claim_closures": "DATE_CLOTURE", "claim_reopenings": "DATE_REOUVERTURE"}

# Names that extracts give to the same thing.
SYNONYMS = {"NUMESINI": "SINISTRE", "NUMPOLICE": "POLICE", "DATESURV": "DATE_SURVENANCE",
            "INTERMEDIAIRE": "INTERMADIAIRE"}

# Amounts an event adds.  Payments are counted once, where they are made: closures and
# reopenings only repeat their total.
EVENT_AMOUNTS = {"claim_payments": {"PAID": "MNT_REGLEMENT"},
                 "claim_openings": {"RESERVE_1": "MONTANT_RESERVE_P", "RESERVE_2": "MONTANT_RESERVE_H"},
                 "claim_closures": {"RESERVE_1": "MNT_RESERVE"},
                 "claim_reopenings": {"RESERVE_1": "MNT_RESERVE"}}

DIM_SINISTRE = DimensionSpec(
    table="dim_sinistre", keys=("numero_sinistre",), sources={"numero_sinistre": "NUMESINI"},
    unknown={"numero_sinistre": "UNKNOWN"})

DIM_NATURE = DimensionSpec(
    table="dim_nature", keys=("code_nature",), sources={"code_nature": "CODNATSI"},
    unknown={"code_nature": "UNKNOWN"})

DIM_CANAL_DECLARATION = replace(DIM_CANAL, sources={"libelle_canal": "CANAL"})

EVENT_DIMENSIONS = (DIM_SINISTRE, DIM_ASSURE, DIM_INTERMEDIAIRE, DIM_LIEU_SURV, DIM_POLICE, DIM_NATURE,
                    DIM_CANAL_DECLARATION, DIM_GARANTIE)

FAIT_EVENEMENT = FactSpec(
    table="fait_evenement",
    date_roles={"fk_date_evenement": "EVENT_DATE", "fk_date_survenance": "DATESURV"},
    dimension_roles={"fk_sinistre": DIM_SINISTRE, "fk_police": DIM_POLICE, "fk_nature": DIM_NATURE,
                     "fk_canal": DIM_CANAL_DECLARATION, "fk_assure": DIM_ASSURE,
                     "fk_intermediaire": DIM_INTERMEDIAIRE, "fk_lieu_survenance": DIM_LIEU_SURV,
                     "fk_garantie": DIM_GARANTIE},
    amounts={"montant_reglement": "PAID"}, sums={"montant_reserve": ("RESERVE_1", "RESERVE_2")},
    texts={"event": "EVENT"},
)

EVENT_KEY_COLUMNS = (
    ("date_evenement", "fk_date_evenement", "date_valeur"),
    ("date_survenance", "fk_date_survenance", "date_valeur"),
    ("numero_sinistre", "fk_sinistre", "numero_sinistre"),
    ("numero_police", "fk_police", "numero_police"),
    ("code_nature", "fk_nature", "code_nature"),
    ("libelle_canal", "fk_canal", "libelle_canal"),
    ("nom_assure", "fk_assure", "nom_assure"),
    ("immatriculation", "fk_assure", "immatriculation"),
    ("code_intermediaire", "fk_intermediaire", "code_intermediaire"),
    ("code_lieusini", "fk_lieu_survenance", "code_lieusini"),
    ("code_garantie", "fk_garantie", "code_garantie"),
)
