"""Rule-based text features as native column expressions.

Rules are ordered lists (first match wins) or keyword lexicons; they compile
to ``CASE`` chains, ``contains`` tests and Java regular expressions, so they
run inside generated code over whole texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (includes the non-breaking space) and ASCII digits,
# spelled out so the patterns mean the same in Java and in RE2-based engines.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
DIGITS = r"[0-9]"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_integer(c: str | Column) -> Column:
    """The first white-space separated token as an integer, else NULL."""
    return F.regexp_extract(_c(c), r"^\s*(\S+)", 1).try_cast("int")


def hours_since_posted(c: str | Column) -> Column:
    """Hours from texts like '30 minutes', '3 hours', '2 days': tested for
    'minute' (n/60), then 'day' (24n), then 'hour' (n); a bare number is taken
    as is; weeks, months and anything else give NULL."""
    text = _c(c)
    n = leading_integer(text).cast("double")
    return (F.when(text.contains("minute"), n / 60.0)
            .when(text.contains("day"), n * 24.0)
            .when(text.contains("hour"), n)
            .otherwise(F.trim(text).try_cast("double")))


def to_number(c: str | Column) -> Column:
    """Numeric value of a text, NULL when it is not a plain number."""
    return F.trim(_c(c)).try_cast("double")


def first_match(text: Column, rules: list[tuple[list[str], str]], default: Column | None = None,
                lower: bool = True) -> Column:
    """Label of the first rule with a keyword that is a substring of the
    (lower-cased) text; ``default`` when none matches."""
    t = F.lower(text) if lower else text
    expr = None
    for words, label in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | t.contains(w)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def any_substring(text: Column, words: list[str], lower: bool = False) -> Column:
    """True if any word is a substring of the text; NULL text gives false."""
    t = F.lower(text) if lower else text
    cond = F.lit(False)
    for w in words:
        cond = cond | t.contains(w)
    return F.coalesce(cond, F.lit(False))


def first_listed(text: Column, vocabulary: list[str]) -> Column:
    """First vocabulary entry, in list order, contained in the text
    (case-sensitive); NULL if none or the text is NULL."""
    expr = F.lit(None).cast("string")
    for word in reversed(vocabulary):
        expr = F.when(text.contains(word), F.lit(word)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- regions

# Indian states and union territories in the order they are tested, as they
# appear lower-cased in free-text locations.
STATES = [
    "andhra pradesh", "arunachal pradesh", "assam", "bihar", "chhattisgarh",
    "goa", "gujarat", "haryana", "himachal pradesh", "jharkhand", "karnataka",
    "kerala", "madhya pradesh", "maharashtra", "manipur", "meghalaya", "mizoram",
    "nagaland", "odisha", "punjab", "rajasthan", "sikkim", "tamil nadu", "telangana",
    "tripura", "uttar pradesh", "uttarakhand", "west bengal", "andaman and nicobar islands",
    "chandigarh", "dadra and nagar haveli", "daman and diu", "delhi", "lakshadweep",
    "puducherry", "jammu & kashmir",
]
# City names that stand for their state, tested after the first state.
CITY_ALIASES = [
    (["bengaluru", "bangalore"], "Karnataka"),
    (["pune", "mumbai", "nagpur"], "Maharashtra"),
    (["chennai", "coimbatore"], "Tamil Nadu"),
    (["vadodara", "ahmedabad"], "Gujarat"),
    (["kolkata"], "West Bengal"),
    (["hyderabad"], "Telangana"),
]
MULTI_STATE = "Multi-state Jobs"


def title_words(name: str) -> str:
    """Capitalize each word the way Python's str.title does for these names."""
    return " ".join(w[:1].upper() + w[1:] for w in name.split(" "))


def region_rules() -> list[tuple[list[str], str]]:
    """Priority order: the first state, then the city aliases, then the rest."""
    first, rest = STATES[0], STATES[1:]
    return ([([first], title_words(first))] + CITY_ALIASES
            + [([s], title_words(s)) for s in rest])


def resolve_region(location: Column) -> Column:
    return first_match(location, region_rules(), F.lit(MULTI_STATE))


# ---------------------------------------------------------------- industries

# Industry categories in priority order with their lower-case keywords.
INDUSTRY_RULES = [
    (["it", "software", "technology", "computer", "internet", "data"], "IT & Software"),
    (["engineering", "manufacturing", "industrial", "machinery", "semiconductor"],
     "Engineering & Manufacturing"),
    (["health", "medical", "pharmaceutical", "biotechnology"], "Healthcare"),
    (["financial", "business", "accounting", "banking", "investment"], "Finance & Business"),
    (["education", "research", "e-learning", "training"], "Education & Research"),
    (["media", "marketing", "advertising", "publishing", "communications"],
     "Media, Marketing & Communications"),
    (["retail", "consumer", "apparel", "luxury", "fashion"], "Retail & Consumer Services"),
    (["energy", "environmental", "oil", "gas", "renewable"], "Energy & Environment"),
    (["transportation", "logistics", "aviation", "automotive", "maritime"],
     "Transportation & Logistics"),
    (["telecom", "wireless"], "Telecommunications"),
    (["government", "public", "administration", "military"], "Government & Public Services"),
]


def industry_category(industry: Column) -> Column:
    """First category with a keyword in the lower-cased industry, else
    'Other'; NULL stays NULL."""
    return F.when(industry.isNotNull(), first_match(industry, INDUSTRY_RULES, F.lit("Other")))


EMPLOYEE_RANGE_PATTERN = rf"^([^\n]*?){WS}+employees"
INDUSTRY_PATTERN = rf"·{WS}+([^\n]*)"


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Capture group of the first match, NULL when the pattern does not match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def employee_range(no_of_employ: Column) -> Column:
    return extract_or_null(no_of_employ, EMPLOYEE_RANGE_PATTERN)


def industry_of(no_of_employ: Column) -> Column:
    return extract_or_null(no_of_employ, INDUSTRY_PATTERN)


def size_rank(range_text: Column) -> Column:
    """Company size rank from the lower bound of '51-200' or '10,001+':
    up to 50 → 1, up to 500 → 2, up to 5000 → 3, larger → 4."""
    low = F.split_part(F.translate(range_text, "+,", ""), F.lit("-"), F.lit(1)).try_cast("bigint")
    return (F.when(low <= 50, 1).when(low <= 500, 2).when(low <= 5000, 3)
            .when(low.isNotNull(), 4)).cast("int")


# ---------------------------------------------------------------- experience

# Patterns tried in order; the first that matches anywhere decides.
YEARS_PATTERNS = [
    rf"(?i)({DIGITS}+)(?:-|{WS}?to{WS}?)({DIGITS}+){WS}years",
    rf"(?i)({DIGITS}+){WS}?\+{WS}?years",
    rf"(?i)(?:at least{WS})?({DIGITS}+){WS}years",
]


def years_required(text: Column) -> Column:
    """Years of experience asked for: the largest number in the first match
    of the first pattern that matches (range, then 'n+', then 'n years')."""
    p1, p2, p3 = YEARS_PATTERNS
    a = F.regexp_extract(text, p1, 1).try_cast("int")
    b = F.regexp_extract(text, p1, 2).try_cast("int")
    return (F.when(text.rlike(p1), F.greatest(a, b))
            .when(text.rlike(p2), F.regexp_extract(text, p2, 1).try_cast("int"))
            .when(text.rlike(p3), F.regexp_extract(text, p3, 1).try_cast("int")))


# Degree flags and the lower-case substrings that set each (flags are independent).
DEGREE_TERMS = {
    "bachelor": ["bachelor", "b.sc", "b.s.", "bs", "undergraduate"],
    "master": ["master", "m.sc", "m.s.", "ms", "graduate"],
    "phd": ["phd", "ph.d.", "doctorate"],
}

# Employment-field vocabularies, tested in this order.
EXPERIENCE_LEVELS = ["Mid-Senior level", "Associate", "Entry level", "Executive", "Director",
                     "Internship"]
JOB_TYPES = ["Full-time", "Contract", "Internship", "Part-time", "Temporary"]

# Perk lexicons: description keywords per category (case-sensitive).
PERK_LEXICON = {
    "benefits": ["bonuses", "awards", "healthcare", "retirement", "vacation", "flexible", "outings"],
    "culture": ["inclusive", "diverse", "balance", "collaborative", "innovative", "diversity",
                "equity", "inclusion", "teamwork", "people"],
    "growth": ["career", "grow", "training", "development", "mentorship", "learning",
               "self-development"],
}

# Role flags: case-insensitive phrases looked for in the job title.
ROLE_PHRASES = {
    "data_analyst": "data analyst",
    "data_engineer": "data engineer",
    "data_scientist": "data scientist",
    "backend": "backend",
}


def follower_count(text: Column) -> Column:
    """'1,234 followers' → 1234; unparseable or NULL → 0."""
    cleaned = F.replace(F.replace(text, F.lit(","), F.lit("")), F.lit(" followers"), F.lit(""))
    return F.coalesce(F.trim(cleaned).try_cast("bigint"), F.lit(0).cast("bigint"))
