"""PII kinds, each with a candidate pattern and three labelers (labeling functions).

The regex labeler validates a candidate's format and check digits, the gazetteer labeler matches its parts
against lookup lists, and the context labeler checks the preceding words. A vote is true (PII), false
(not PII) or null (abstain). The patterns are written to match in linear time and without growing the
stack, however long a run of letters or digits is.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from itinera.llm.expressions import let

# Common given names and family names in English, French, German, Italian and Spanish.
GIVEN_NAMES = """Alessandro Alice Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Catherine Charles
    Chiara Christian Christopher Claire Daniel David Elena Elizabeth Emily Emma Francesca Francesco Francisco François
    George Giovanni Giulia Giuseppe Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Luca Lucía Luis Manuel Marco Margaret Maria María Marie Mario
    Mark Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Paolo Patricia Paul Peter Philippe Pierre
    Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
FAMILY_NAMES = """Anderson Becker Bernard Bianchi Brown Colombo Davis Doe Dubois Dupont Durand Esposito Fernández
    Ferrari Fischer Garcia García González Hoffmann Jackson Johnson Jones Lefebvre Leroy López Martin Martínez Meyer
    Miller Moore Moreau Müller Pérez Petit Ricci Rodríguez Romano Rossi Russo Sánchez Schmidt Schneider Schulz Smith
    Taylor Thompson Wagner Weber Williams Wilson""".split()
# Words indicating that a capitalised phrase is not a person's name.
INSTITUTIONS = """Airport Bank College Company Foundation Hospital Hotel Inc Institute License Ltd Museum
    University""".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()
# Titles and other cue words that precede a person's name.
TITLES = """dear doctor dr frau herr madame miss mme monsieur mr mrs ms name prof señor señora signed signor
    signora""".split()
TOP_LEVEL_DOMAINS = (
    "at be ca ch com de edu es eu fr gov info io it net nl org uk us".split()
)
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp".split()
# Prefixes of reserved IP addresses: unspecified, loopback and broadcast.
RESERVED_NETWORKS = "0. 127. 255.".split()
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
CALLING_CODES = "+1 +31 +32 +33 +34 +39 +41 +43 +44 +49 +52 +55 +61 +81 +86 +91".split()
TOLL_FREE_PREFIXES = "800 833 844 855 866 877 888 0800".split()
# Well-known sample Social Security numbers.
SPECIMEN_IDS = "078-05-1120 219-09-9999".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
# API key prefixes of well-known services.
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _any_of(words: list[str]) -> str:
    return "(?:" + "|".join(rf"\Q{word}\E" for word in words) + ")"


def _pattern_labeler(
    in_favour: str | None = None, against: str | None = None
) -> Callable[[Column], Column]:
    """Build a labeler that votes according to which pattern matches; ``against`` takes precedence."""

    def labeler(text: Column) -> Column:
        rules = ((against, False), (in_favour, True))
        votes = [
            F.when(text.rlike(pattern), vote) for pattern, vote in rules if pattern
        ]
        return F.coalesce(*votes)

    return labeler


def _context_labeler(
    in_favour: str, against: str, words_between: int = 2
) -> Callable[[Column], Column]:
    """Build a labeler that votes based on keywords in the last few words before a candidate."""
    suffix = rf"\b(?:\W++\w++){{0,{words_between}}}\W*+\z"
    return _pattern_labeler(
        *(
            rf"(?iU)(?<!\p{{L}}){_any_of(words.split())}{suffix}"
            for words in (in_favour, against)
        )
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card(text: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(text), is_valid)


def _is_iban(text: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind. Only texts containing ``sign`` are searched; ``0`` means any digit.

    For a ``base`` kind, the regex labeler alone determines which candidates are accepted.
    """

    name: str
    sign: str
    pattern: str
    regex: Callable[[Column], Column]
    gazetteer: Callable[[Column], Column]
    context: Callable[[Column], Column]
    base: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _pattern_labeler("@"),
        _pattern_labeler(
            rf"(?i)\.{_any_of(TOP_LEVEL_DOMAINS)}$",
            rf"(?i)\.{_any_of(FILE_EXTENSIONS)}$",
        ),
        _context_labeler(
            "contact correo courriel email mail mailto write", "clone scp src ssh"
        ),
        base=True,
    ),
    PiiKind(
        "ip",
        "0",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        _pattern_labeler(against=f"^{_any_of(RESERVED_NETWORKS)}"),
        _context_labeler(
            "address client host ip login", "build release section version"
        ),
        base=True,
    ),
    PiiKind(
        "card",
        "0",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        _pattern_labeler(f"^(?=.{{16}}){_any_of(CARD_PREFIXES)}"),
        _context_labeler(
            "card carta carte karte mastercard tarjeta visa",
            "invoice isbn order tracking",
        ),
        base=True,
    ),
    PiiKind(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: F.length(_extract_digits(text)).between(8, 15),
        _pattern_labeler(f"^{_any_of(CALLING_CODES)}", r"^\+0"),
        _context_labeler(
            "call fax mobile phone tel telefon telefono teléfono téléphone",
            "gmt score utc",
        ),
        base=True,
    ),
    PiiKind(
        "name",
        " ",
        # Two or three capitalised words. A match cannot start with a title or with another word before a given name.
        rf"(?={_CAPITALISED} \p{{Lu}})(?<!\p{{L}})(?!(?iu:{_any_of(TITLES)}) )"
        rf"(?:{_any_of(GIVEN_NAMES)}|{_CAPITALISED}(?! {_any_of(GIVEN_NAMES)} \p{{Lu}}))"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}",
        _pattern_labeler(r" \p{Lu}\. ", r"^(\S+) \1(?: |$)"),
        _pattern_labeler(
            f"^{_any_of(GIVEN_NAMES)} | {_any_of(FAMILY_NAMES)}$",
            f" {_any_of(INSTITUTIONS + STREET_TYPES)}(?: |$)",
        ),
        _context_labeler(" ".join([*TITLES, "named"]), "the", words_between=0),
    ),
    PiiKind(
        "address",
        "0",
        rf"(?<![\w.,-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}(?:, {_CAPITALISED},? (?:[A-Z]{{2}} )?[0-9]{{5}})?",
        _pattern_labeler("[0-9]{5}$", "^0"),
        _pattern_labeler(
            f" {_any_of(STREET_TYPES)}(?:[ ,]|$)", f" {_any_of(INSTITUTIONS)}$"
        ),
        _context_labeler(
            "address deliver live lives living resides ship", "chapter page since"
        ),
    ),
    PiiKind(
        "local_phone",
        "0",
        r"(?<![\w+(])(?<![0-9)][ .-])"
        r"(?:\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ /][0-9]{2,8}){1,4})"
        r"(?![ .-]?[0-9])",
        lambda text: F.when(
            ~F.length(_extract_digits(text)).between(9, 12), False
        ).when(text.rlike(r"^\(|-.*-"), True),
        _pattern_labeler(against=rf"^\(?{_any_of(TOLL_FREE_PREFIXES)}"),
        _context_labeler(
            "call fax mobile phone tel telefon telefono teléfono téléphone",
            "invoice isbn order part",
        ),
    ),
    PiiKind(
        "national_id",
        "0",
        # A US Social Security number or an Italian tax code.
        r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z])(?![\w-])",
        _pattern_labeler(".", "^(?:000|666|9)|-00-|-0000"),
        _pattern_labeler(against=_any_of(SPECIMEN_IDS)),
        _context_labeler("fiscale security ssn taxpayer", "invoice order part serial"),
    ),
    PiiKind(
        "iban",
        "0",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_iban,
        lambda text: text.rlike(f"^{_any_of(IBAN_COUNTRIES)}"),
        _context_labeler(
            "account compte conto cuenta iban konto", "order serial tracking"
        ),
    ),
    PiiKind(
        "secret",
        "0",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++(?!@)",
        _pattern_labeler(
            r"^\p{XDigit}{32,}+$|^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d){4}",
            r"^(?:[^-]*+-){4}",
        ),
        _pattern_labeler(f"^{_any_of(KEY_PREFIXES)}"),
        _context_labeler(
            "apikey bearer key passwd password secret token",
            "checksum commit digest hash md5 sha1 sha256",
        ),
    ),
)
