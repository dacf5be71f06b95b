"""Declared schemas of the input and output tables, as Spark DDL.

Every column is nullable.  Loading checks that the declared columns exist and
casts them to the declared types; undeclared extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "ds_raw": (
        "row_id bigint, STUDY string, PATNUM string, SITENM string, FORML string, "
        "INSTANCE string, IT_DSTERM string, IT_DSDECOD string, OTHERSP string, "
        "DSDTCOL string, DSTMCOL string, IT_DSSTDAT string, entered_at timestamp"
    ),
    "study_ct": (
        "codelist_code string, term_code string, term_value string, "
        "collected_value string, term_preferred_term string, term_synonyms string"
    ),
    "dm": (
        "STUDYID string, DOMAIN string, USUBJID string, SUBJID string, SITEID string, "
        "RFSTDTC string, AGE double, AGEU string, SEX string, RACE string, ARMCD string, "
        "ARM string, ACTARM string, COUNTRY string, DMDTC string"
    ),
    "ex": (
        "STUDYID string, DOMAIN string, USUBJID string, EXSEQ bigint, EXTRT string, "
        "EXDOSE double, EXDOSU string, EXDOSFRM string, EXSTDTC string, EXENDTC string, "
        "VISIT string"
    ),
    "vs": (
        "STUDYID string, DOMAIN string, USUBJID string, VSSEQ bigint, VSTESTCD string, "
        "VSTEST string, VSPOS string, VSORRES string, VSORRESU string, VSSTRESC string, "
        "VSSTRESN double, VSSTRESU string, VSSTAT string, VISITNUM double, VISIT string, "
        "VSDTC string"
    ),
    "ae": (
        "STUDYID string, DOMAIN string, USUBJID string, AESEQ bigint, AETERM string, "
        "AEDECOD string, AEBODSYS string, AESEV string, AESER string, AESTDTC string, "
        "AEENDTC string"
    ),
    "adae": (
        "STUDYID string, USUBJID string, AESEQ bigint, TRT01A string, AETERM string, "
        "AEDECOD string, AESOC string, AESEV string, AESER string, TRTEMFL string, "
        "ASTDT date"
    ),
    "ds": (
        "STUDYID string, DOMAIN string, USUBJID string, DSSEQ bigint, DSTERM string, "
        "DSDECOD string, DSCAT string, VISIT string, DSSTDTC string"
    ),
    "adsl": (
        "STUDYID string, USUBJID string, SITEID string, TRT01P string, TRT01A string, "
        "SAFFL string"
    ),
}

# Output tables.
DS_OUT = (
    "STUDYID string, DOMAIN string, USUBJID string, DSSEQ int, DSTERM string, "
    "DSDECOD string, DSCAT string, VISITNUM int, VISIT string, DSDTC string, "
    "DSSTDTC string, DSSTDY int"
)
ADSL_OUT = (
    "STUDYID string, USUBJID string, AGEGR9 string, AGEGR9N int, TRTSDTM string, "
    "TRTSTMF string, ITTFL string, TRTEDTM string, LSTAVLDT date"
)


def schema_of(name: str) -> StructType:
    """Declared schema of a named table."""
    try:
        return StructType.fromDDL(DDL[name])
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}; known: {sorted(DDL)}")


def column_names(ddl: str) -> list[str]:
    return StructType.fromDDL(ddl).fieldNames()
