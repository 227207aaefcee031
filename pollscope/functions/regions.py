"""Extract Korean provinces from free-text addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Provinces and metropolitan cities in their official order, mapped to the keywords that identify them.
PROVINCE_KEYWORDS = {
    "서울특별시": ["서울"],
    "부산광역시": ["부산"],
    "대구광역시": ["대구"],
    "인천광역시": ["인천"],
    "광주광역시": ["광주"],
    "대전광역시": ["대전"],
    "울산광역시": ["울산"],
    "세종특별자치시": ["세종"],
    "경기도": ["경기"],
    "강원도": ["강원"],
    "충청북도": ["충북", "충청북도"],
    "충청남도": ["충남", "충청남도"],
    "전라북도": ["전북", "전라북도"],
    "전라남도": ["전남", "전라남도"],
    "경상북도": ["경북", "경상북도"],
    "경상남도": ["경남", "경상남도"],
    "제주특별자치도": ["제주"],
}


def province(address_column: str) -> Column:
    """Return the first province in ``PROVINCE_KEYWORDS`` with a keyword in the address; null if none matches.

    Precedence follows mapping order, not position in the address, so 경기도 광주시 maps to 광주광역시.
    """
    when_clauses = [
        f"WHEN contains({address_column}, '{keyword}') THEN '{name}'"
        for name, keywords in PROVINCE_KEYWORDS.items()
        for keyword in keywords
    ]
    return expr(f"CASE {' '.join(when_clauses)} END")
