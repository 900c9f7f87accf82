"""Regular-expression tokens of the timing-sheet layouts (Java regex syntax,
as used by Spark's ``rlike`` / ``regexp_extract``).

A driver is an initial, a dot, a space and an upper-case surname whose words
(capitals of any alphabet, apostrophes, hyphens) are separated by single
spaces, so a name ends at two spaces or the end of the line.
"""

# Driver name: initial, dot, space, then upper-case words separated by one space.
# A name printed too long for its column may touch the next field: it never
# ends on the capital that starts a mixed-case word (an entrant).
DRIVER = r"\p{Lu}\. [\p{Lu}'\-]+(?: [\p{Lu}'\-]+)*(?!\p{Ll})"
# Nationality: three capitals.
NAT = r"[A-Z]{3}"
# Car number, position: one or two digits.
NUM = r"\d{1,2}"
# Lap counts and lap numbers.
LAPS = r"\d{1,3}"
# A lap time m:ss.fff (also mm:ss.fff).
LAP_TIME = r"\d{1,2}:\d\d\.\d{3}"
# A race time h:mm:ss.fff, mm:ss.fff or m:ss.fff.
RACE_TIME = r"(?:\d+:)?\d{1,2}:\d\d\.\d{3}"
# A short duration [m:]ss.fff (pit stops, sectors).
SHORT_TIME = r"(?:\d+:)?\d{1,2}\.\d{3}"
# A gap in seconds, possibly 100 s or more.
SECONDS = r"\d+\.\d{1,3}"
# A speed in km/h: 2-3 digits, 1-3 decimals.
KPH = r"\d{2,3}\.\d{1,3}"
# A clock time h:mm:ss or hh:mm:ss.
CLOCK = r"\d{1,2}:\d\d:\d\d"
# Any printed time token on a lap sheet: a duration or a clock.
TIME_TOKEN = r"\d+(?::\d\d)*(?:\.\d{1,3})?"
