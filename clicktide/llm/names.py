"""Reference data for detecting and generating personal names in the Latin, Cyrillic and Greek scripts."""

from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Script:
    """A script's common given names, and the letters and suffixes used to generate new names."""

    letters: range
    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    given_endings: dict[str, str]
    family_endings: dict[str, tuple[str, ...]]


LATIN = Script(
    range(0x41, 0x250),
    "bcdfghklmnprstvz",
    "aeiou",
    {
        FEMALE: """alice amanda anna barbara camille carmen charlotte claire elizabeth emily emma isabel jane jennifer
            jessica julia karen laura linda lisa lucia margaret maria marie mary nancy olivia patricia sabine sarah
            sofia sophie susan ursula""".split(),
        MALE: """andrew antonio bob carlos charles daniel david george hans henry jacques james javier john josé joseph
            juan klaus luis manuel matthew michael miguel paul peter philippe pierre richard robert stefan steven
            thomas william wolfgang""".split(),
    },
    {FEMALE: "lia", MALE: "rick", UNKNOWN: "n"},
    {
        FEMALE: ("ova", "eva", "ska", "ová"),
        MALE: ("ov", "ev", "ski"),
        UNKNOWN: ("ton",),
    },
)
CYRILLIC = Script(
    range(0x400, 0x530),
    "бвгдзклмнпрст",
    "аеиоу",
    {
        FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
        MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    },
    {FEMALE: "на", MALE: "мир", UNKNOWN: "ля"},
    {
        FEMALE: ("ова", "ева", "ина", "ская"),
        MALE: ("ов", "ев", "ин", "ский"),
        UNKNOWN: ("ко",),
    },
)
GREEK = Script(
    range(0x370, 0x400),
    "βγδκλμνπρτφχ",
    "αειο",
    {
        FEMALE: "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
        MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
    },
    {FEMALE: "νία", MALE: "νος", UNKNOWN: "ρι"},
    {FEMALE: ("ου", "άκη"), MALE: ("ος", "άκης"), UNKNOWN: ("ρας",)},
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)

GENDERS = {
    name: gender
    for script in SCRIPTS
    for gender, names in script.given_names.items()
    for name in names
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Frau Madame Mme Señora Sra".split(), FEMALE),
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), UNKNOWN),
}

# Lowercase particles that precede a family name. They are not identifying, so they are left unchanged.
PARTICLES = ("van der", "van den", "van", "von", "de la", "de", "del", "da", "di", "du")

# Context phrases that mark the following text as a personal name, even an uncommon one.
INTRODUCTIONS = (
    "my name is",
    "full name:",
    "mein name ist",
    "je m'appelle",
    "me llamo",
    "меня зовут",
    "με λένε",
)


def detect_script(letter: str) -> Script | None:
    return next((script for script in SCRIPTS if ord(letter) in script.letters), None)
