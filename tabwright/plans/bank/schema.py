"""Table schemas, product columns and reference months for the bank dataset."""

from __future__ import annotations

from datetime import date

from tabwright.operators.panel import Panel
from tabwright.sources.tables import Table

TRAINING_MONTH = date(2015, 6, 28)
SPRING_TRAINING_MONTHS = (date(2015, 5, 28), TRAINING_MONTH)
LATEST_MONTH = date(2016, 5, 28)

NUM_RECOMMENDATIONS = 7
UNKNOWN_PROVINCE = 99


def _flag_columns(codes: str) -> tuple[str, ...]:
    payment_codes = ("nomina", "nom_pens", "recibo")
    return tuple(
        f"ind_{c}_ult1" if c in payment_codes else f"ind_{c}_fin_ult1"
        for c in codes.split()
    )


# All product flags in column order, followed by two ordered subsets used as prediction targets.
PRODUCTS = _flag_columns(
    "ahor aval cco cder cno ctju ctma ctop ctpp deco deme dela ecue fond hip plan pres reca tjcr "
    "valo viv nomina nom_pens recibo"
)
CORE_TARGETS = _flag_columns(
    "recibo cco nom_pens nomina tjcr ecue cno ctma reca ctop ctpp valo"
)
WIDE_TARGETS = _flag_columns(
    "cco recibo nom_pens nomina tjcr reca cno ecue dela deco ctma fond ctop valo ctpp ctju deme "
    "plan cder pres hip viv"
)

# Customer attribute columns, as exported. Most numeric values arrive as padded strings.
CUSTOMER_COLUMNS = {
    "ncodpers": "bigint",
    "fecha_dato": "date",
    "ind_empleado": "string",
    "pais_residencia": "string",
    "sexo": "string",
    "age": "string",
    "fecha_alta": "string",
    "ind_nuevo": "string",
    "antiguedad": "string",
    "indrel": "string",
    "ult_fec_cli_1t": "string",
    "indrel_1mes": "string",
    "tiprel_1mes": "string",
    "indresi": "string",
    "indext": "string",
    "conyuemp": "string",
    "canal_entrada": "string",
    "indfall": "string",
    "tipodom": "string",
    "cod_prov": "int",
    "nomprov": "string",
    "ind_actividad_cliente": "int",
    "renta": "string",
    "segmento": "string",
}
SNAPSHOT_COLUMNS = {**CUSTOMER_COLUMNS, **dict.fromkeys(PRODUCTS, "int")}

SNAPSHOTS = Table(
    "bank_snapshots", ", ".join(map(" ".join, SNAPSHOT_COLUMNS.items())), keys=2
)
SCORING = Table(
    "bank_scoring", ", ".join(map(" ".join, CUSTOMER_COLUMNS.items())), keys=2
)
PANEL = Panel("ncodpers", "fecha_dato", PRODUCTS)
