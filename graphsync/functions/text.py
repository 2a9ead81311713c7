"""Key normal form for collision reports: Unicode NFC, white space stripped at both
ends, full Unicode lower case.

Spark SQL has no Unicode normalisation function, so this is a small vectorised pandas
UDF (Arrow batches). It is applied to distinct keys only. The UDF is built inside a
function so that it is shipped to the Python workers by value and needs no install of
this package on the executors.
"""


import unicodedata

from pyspark.sql import Column


def _make_udf():
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def normal(s):
        import unicodedata as ud

        return ud.normalize("NFC", s).strip().lower()

    @pandas_udf("string")
    def normal_form_udf(col: pd.Series) -> pd.Series:
        return col.map(normal, na_action="ignore")

    return normal_form_udf


_UDF = None


def normal_form(c: Column) -> Column:
    """NFC, then stripped, then lower-cased text of a string column (null stays null)."""
    global _UDF
    if _UDF is None:
        _UDF = _make_udf()
    return _UDF(c)


def nfc(s: str) -> str:
    return unicodedata.normalize("NFC", s)
