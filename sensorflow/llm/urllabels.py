"""Labelled URLs to train the URL classifier on, built from word lists.

Both kinds of hosts get the same prefixes, endings, additions and paths, so
that only their names tell them apart.  Most hosts on the web have names that
say nothing; made-up syllables stand for those among the ordinary ones.
"""

from __future__ import annotations

import random

ORDINARY = """
museum library university school college academy research science physics biology history archive journal
news weather travel railway airport hotel garden recipes kitchen bakery coffee market furniture books
poetry music orchestra theatre cinema photo gallery painting design architecture bridge river mountain forest
ocean wildlife birds farm village city council government parliament court health hospital clinic dental nursing
sports football cricket cycling running chess puzzle toys children family church charity volunteer software
kernel database python developer docs wiki encyclopedia dictionary language translate maps climate energy solar
engineering motors bicycle electronics insurance accounting legal consulting printing packaging
""".split()
UNWANTED = """
casino poker slots jackpot roulette blackjack betting bookie gambling lottery pills viagra cialis pharmacy meds
steroids diet porn xxx sex nude escort adult cams milf hentai payday loans cash getrich crypto forex doubler
winner prize giftcard survey clickbait spam bulkmail adserver popads tracker banner popunder affiliate
warez cracked keygen torrent serials replica fake rolex backlinks followers phishing malware scam hacked
""".split()
ADDITIONS = "best free online now club world center group my the top 24 365 one first live city daily home plus shop info".split()
PREFIXES = ["", "www.", "blog.", "m.", "en.", "shop."]
ENDINGS = ["com", "org", "net", "de", "co.uk", "fr", "info", "example.com", "example.org", "example.net"]
PATHS = ["/", "/about", "/en/index.html", "/2021/06/a-long-story", "/de/artikel/7", "/item/58231", "/search/results", "/fr/345"]


def made_up_word(pick: random.Random) -> str:
    """Two to four syllables of a consonant or two, a vowel and perhaps another consonant."""
    consonants = "b c d f g h k l m n p r s t v w z ch sh th st tr br nd ll".split()
    return "".join(pick.choice(consonants) + pick.choice("aeiouy") + pick.choice(["", "", "n", "r", "s", "l", "t"])
                   for _ in range(pick.randint(2, 4)))


def host_names(words: list[str], each: int, pick: random.Random) -> list[str]:
    """``each`` names for every word: alone, or with a usual or made-up addition
    before or after it."""
    forms = ("{word}", "{word}{other}", "{other}{word}", "{word}-{other}", "{other}-{word}")
    return [pick.choice(forms).format(word=word, other=pick.choice([pick.choice(ADDITIONS), made_up_word(pick)]))
            for word in words for _ in range(each)]


def labelled_urls(each: int = 20, seed: int = 3) -> list[tuple[str, int]]:
    """URLs with label 1 if their host is unwanted, else 0."""
    pick = random.Random(seed)
    unwanted = host_names(UNWANTED, each, pick)
    ordinary = host_names(ORDINARY, each, pick) + host_names([made_up_word(pick) for _ in range(1500)], 1, pick)
    return [(f"https://{pick.choice(PREFIXES)}{name}.{pick.choice(ENDINGS)}{pick.choice(PATHS)}", label)
            for label, names in enumerate((ordinary, unwanted)) for name in names]
