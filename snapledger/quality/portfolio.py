"""Ingestion spec for the portfolio feed."""

from __future__ import annotations

from snapledger.quality.spec import CURRENT_DATE, FeedSpec, FieldSpec

# The feed's field names, bounds, formats, severities and confidentiality levels, as agreed
# with the data provider.
_CONFIDENTIAL_CODE = {
    "type": "number",
    "nullable": False,
    "min_value": "0",
    "max_value": "99999",
    "masked": True,
    "confidentiality_level": 4,
}
COMPANY = FieldSpec(
    "gs07_idempr",
    "company_code",
    primary_key=True,
    consistency_checks=">= $gs07_idempr2; <= 12300000",
    metrics=("count", "mean", "stddev", "min"),
    **_CONFIDENTIAL_CODE,
)
SECOND_NUMBER = FieldSpec("gs07_idempr2", "just_number", **_CONFIDENTIAL_CODE)
INDICATOR = FieldSpec(
    "gs07_cartetip",
    "portfolio_indicator",
    primary_key=True,
    nullable=False,
    formats=("[a-zA-Z0-9 !@#$%^&*()_+~]+",),
    max_length=2,
    severity="ERROR",
    confidentiality_level=4,
)
MODIFICATION_DATE = FieldSpec(
    "gs07_fecmodi",
    "modification_date",
    type="date",
    formats=("yyyy-MM-dd", "yyyy.MM.dd"),
    min_value="1999-08-14",
    max_value=CURRENT_DATE,
    consistency_checks=">= 2011-01-02; <= 2018-01-02",
    severity="ERROR",
    severities={"format": "WARNING"},
    confidentiality_level=4,
)
PORTFOLIO = FeedSpec(
    "portfolio",
    (COMPANY, SECOND_NUMBER, INDICATOR, MODIFICATION_DATE),
    target_name="tipo_cartera_target",
    field_delimiter="\t",
    severity="FATAL",
    severities={"maxValue": "ERROR"},
    warning_threshold=0.0,
    failure_threshold=0.6,
    confidentiality_level=3,
)
