"""Word lists for cleaning US company names and street addresses."""

# Legal forms and their abbreviations. These are abbreviated first, then removed as suffixes.
LEGAL_FORM_ABBREVIATIONS = (("company", "co"), ("corporation", "corp"))

# Legal and generic suffixes that do not help identify a company.
COMPANY_SUFFIXES = ("co", "corp", "inc", "llc", "lp", "ltd", "service", "services")

# The classic list of 127 English stop words, in alphabetical order.
STOP_WORDS = tuple("""
    a about above after again against all am an and any are as at be because been before being
    below between both but by can did do does doing don down during each few for from further had
    has have having he her here hers herself him himself his how i if in into is it its itself just
    me more most my myself no nor not now of off on once only or other our ours ourselves out over
    own s same she should so some such t than that the their theirs them themselves then there
    these they this those through to too under until up very was we were what when where which
    while who whom why will with you your yours yourself yourselves
    """.split())

# Postal abbreviations for street types and directionals, applied in order:
# "way" must come after the longer words that contain it.
STREET_ABBREVIATIONS = (
    ("alley", "aly"),
    ("avenue", "ave"),
    ("boulevard", "blvd"),
    ("circle", "cir"),
    ("court", "ct"),
    ("cove", "cv"),
    ("canyon", "cyn"),
    ("drive", "dr"),
    ("expressway", "expy"),
    ("highway", "hwy"),
    ("lane", "ln"),
    ("parkway", "pkwy"),
    ("place", "pl"),
    ("point", "pt"),
    ("road", "rd"),
    ("square", "sq"),
    ("street", "st"),
    ("terrace", "ter"),
    ("way", "wy"),
    ("south", "s"),
    ("north", "n"),
    ("east", "e"),
    ("west", "w"),
    ("northwest", "nw"),
    ("northeast", "ne"),
    ("southwest", "sw"),
    ("southeast", "se"),
)
