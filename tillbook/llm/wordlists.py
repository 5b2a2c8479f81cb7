"""Short lower-case word lists used by the operators' rules."""

# The most common function words in English, German, French and Spanish, one paragraph per language.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his how i if in is it its not of on or she that the
    their there they this to was we were what when which who will with would you

    auch auf das dass dem den der des die ein eine er es für im ist mit nicht sich sie und von wie zu

    au aux avec ce dans de du elle en est et il la le les ne nous par pas pour que qui se sur un une vous

    al como con del el las lo los más no para pero por su una y
    """.split())

# Spelled-out English numbers.
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
    """.split())

# Units of length, mass, volume, time, money and a few other quantities.
UNITS = frozenset("""
    mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres gallon gallons pint pints cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros peso pesos yen rupee rupees usd eur gbp
    % percent degree degrees mph kph watt watts kw volt volts joule joules kb mb gb
    """.split())

# Neutral terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "cisgender",
    ),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "latino",
        "arab",
        "mexican",
        "indian",
        "chinese",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "americans",
        "latinos",
        "arabs",
        "mexicans",
        "indians",
        "immigrants",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
