"""License detection rules that match names, URLs and characteristic phrases.

Patterns match whole words in lowercased text, with everything between two words normalised to a
single space: ``Apache-2.0`` becomes ``apache 2 0``. Phrases come from the public license texts,
and labels follow their SPDX identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

# Rule priorities, from a bare mention to an explicit negation. The higher wins when matches overlap.
MENTION = 40
NAME = 60
VERSION = 75
ADDRESS = 80
WORDING = 90
CLAUSE = 95
DENIAL = 100


@dataclass(frozen=True)
class Rule:
    """A regex ``pattern`` prefiltered by ``keywords``; every match must contain one of them.

    A rule without a label is not reported, but suppresses the matches it covers.
    """

    label: str | None
    priority: int
    keywords: str
    pattern: str


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = "as published by the free software foundation"


def _word_gap_pattern(max_words: int) -> str:
    """Return a regex that matches a gap of up to ``max_words`` words."""
    return f" (?:[^ ]+ ){{0,{max_words}}}?"


# Nearly every license notice contains one of these three phrases.
BASE_RULES = (
    Rule("cc-by", MENTION, "cc", "cc by"),
    Rule("gpl", MENTION, "general", "general public license"),
    Rule("reserved", NAME, "reserved", "all rights reserved"),
)

_PERMISSIVE = (
    ("0bsd", VERSION, "0bsd", "0bsd"),
    ("0bsd", VERSION, "bsd", "(?:bsd zero clause|zero clause bsd)"),
    ("afl", NAME, "academic", f"academic free {_LICENSE}"),
    (
        "afl-2.1",
        VERSION,
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        VERSION,
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    ("apache", NAME, "apache", f"apache (?:software )?{_LICENSE}d?"),
    (
        "apache-1.1",
        VERSION,
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "apache-1.1",
        WORDING,
        "apache",
        "includes software developed by the apache software",
    ),
    (
        "apache-2.0",
        VERSION,
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", VERSION, "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        VERSION,
        "apache",
        f"(?:under|identifier|{_LICENSE}) (?:the )?apache 2 0",
    ),
    ("apache-2.0", ADDRESS, "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        WORDING,
        "asf",
        "licensed to the apache software foundation asf under one",
    ),
    ("artistic", NAME, "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("artistic", WORDING, "perl", "under the same terms as perl itself"),
    (
        "artistic-1.0",
        VERSION,
        "artistic",
        f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0",
    ),
    (
        "artistic-2.0",
        VERSION,
        "artistic",
        f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0",
    ),
    ("beerware", NAME, "beer beerware", f"beer ?ware {_LICENSE}"),
    ("beerware", WORDING, "beer", "you can buy me a beer in return"),
    ("blueoak-1.0.0", NAME, "oak", f"blue oak model {_LICENSE}"),
    ("blueoak-1.0.0", ADDRESS, "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    ("bsd", NAME, "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    (
        "bsd",
        WORDING,
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    ("bsd-2-clause", VERSION, "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", VERSION, "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        VERSION,
        "bsd",
        "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)",
    ),
    ("bsd-3-clause", VERSION, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        CLAUSE,
        "endorse",
        f"neither the name{_word_gap_pattern(25)}be used to endorse",
    ),
    ("bsd-3-clause-clear", VERSION, "bsd", f"clear bsd {_LICENSE}"),
    ("bsd-4-clause", VERSION, "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    (
        "bsd-4-clause",
        CLAUSE,
        "advertising",
        "all advertising materials mentioning features",
    ),
    ("bsl-1.0", NAME, "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("bsl-1.0", ADDRESS, "boost", "boost org license 1 0"),
    ("curl", NAME, "curl", f"the curl {_LICENSE}"),
    ("ecl-2.0", NAME, "educational", f"educational community {_LICENSE}"),
    ("efl-2.0", NAME, "eiffel", f"eiffel forum {_LICENSE}"),
    (
        "fsfap",
        WORDING,
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
    ("ftl", NAME, "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("hpnd", NAME, "historical", "historical permission notice and disclaimer"),
    ("icu", NAME, "icu", f"icu {_LICENSE}"),
    ("ijg", WORDING, "jpeg", "based in part on the work of the independent jpeg group"),
    ("imagemagick", NAME, "imagemagick", f"imagemagick {_LICENSE}"),
    ("isc", NAME, "isc", f"(?:isc {_LICENSE}d?|{_LICENSE} (?:identifier )?isc)"),
    (
        "isc",
        WORDING,
        "fee",
        "distribute this software for any purpose with or without fee",
    ),
    ("json", CLAUSE, "evil", "the software shall be used for good not evil"),
    ("libpng", NAME, "libpng", f"libpng {_LICENSE}"),
    ("miros", NAME, "miros", f"miros {_LICENSE}"),
    ("mit", NAME, "mit expat", f"(?:mit|expat) (?:style )?{_LICENSE}d?"),
    (
        "mit",
        NAME,
        "mit",
        f"(?:{_LICENSE}d under (?:the )?|{_LICENSE} (?:identifier )?)mit",
    ),
    ("mit", ADDRESS, "opensource", "opensource org licenses? mit"),
    (
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person",
    ),
    (
        "mit",
        WORDING,
        "portions",
        "included in all copies or substantial portions of the software",
    ),
    ("mit-0", VERSION, "attribution", f"mit no attribution(?: {_LICENSE})?"),
    ("ms-pl", NAME, "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("mulanpsl-2.0", NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("ncsa", NAME, "ncsa", f"ncsa open source {_LICENSE}"),
    ("ntp", NAME, "ntp", f"ntp {_LICENSE}"),
    ("oldap-2.8", NAME, "openldap", f"openldap public {_LICENSE}"),
    ("openssl", NAME, "openssl", f"openssl {_LICENSE}"),
    (
        "openssl",
        WORDING,
        "openssl",
        "includes software developed by the openssl project",
    ),
    ("php-3.01", NAME, "php", f"the php {_LICENSE}"),
    ("php-3.01", ADDRESS, "php", "php net license 3 01"),
    ("postgresql", NAME, "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", NAME, "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("ruby", NAME, "ruby", f"(?:ruby (?:s )?{_LICENSE}|same terms as ruby)"),
    ("tcl", NAME, "tcl", f"tcl (?:tk )?{_LICENSE}"),
    ("unicode-3.0", NAME, "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?"),
    ("upl-1.0", NAME, "permissive", f"universal permissive {_LICENSE}"),
    ("vim", NAME, "vim", f"vim {_LICENSE}"),
    ("w3c", NAME, "w3c", f"w3c (?:software|document){_word_gap_pattern(4)}{_LICENSE}"),
    ("wtfpl", NAME, "wtfpl", "wtfpl"),
    ("x11", VERSION, "x11", f"(?:mit )?x11 {_LICENSE}"),
    ("x11", CLAUSE, "consortium", "the name of the x consortium shall not be used"),
    ("zlib", NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    (
        "zlib",
        WORDING,
        "misrepresented",
        "origin of this software must not be misrepresented",
    ),
    ("zpl-2.1", NAME, "zope", f"zope public {_LICENSE}"),
)

_COPYLEFT = (
    ("apsl-2.0", NAME, "apple", f"apple public source {_LICENSE}"),
    ("cal-1.0", NAME, "cryptographic", f"cryptographic autonomy {_LICENSE}"),
    ("cddl", MENTION, "cddl", "cddl"),
    ("cddl", NAME, "distribution", f"common development and distribution {_LICENSE}"),
    ("cddl-1.0", VERSION, "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", VERSION, "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cecill", NAME, "cecill", "cecill"),
    ("cecill-b", VERSION, "cecill", "cecill b"),
    ("cecill-c", VERSION, "cecill", "cecill c"),
    ("cern-ohl", NAME, "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("classpath-exception-2.0", CLAUSE, "classpath", "classpath exception"),
    ("cpal-1.0", NAME, "attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", NAME, "common", f"common public {_LICENSE}"),
    ("epl", NAME, "eclipse", f"eclipse public {_LICENSE}"),
    (
        "epl-1.0",
        VERSION,
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    ("epl-1.0", ADDRESS, "epl", "eclipse org legal epl v10"),
    (
        "epl-2.0",
        VERSION,
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    ("erlpl-1.1", NAME, "erlang", f"erlang public {_LICENSE}"),
    ("eupl", NAME, "european eupl", f"(?:european union public {_LICENSE}|eupl)"),
    (
        "eupl-1.1",
        VERSION,
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        VERSION,
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("gcc-exception-3.1", CLAUSE, "gcc", "gcc runtime library exception"),
    ("ipl-1.0", NAME, "ibm", f"ibm public {_LICENSE}"),
    ("llvm-exception", CLAUSE, "llvm", "with llvm exceptions?"),
    ("lpl-1.02", NAME, "lucent", f"lucent public {_LICENSE}"),
    ("lppl", NAME, "latex lppl", f"(?:latex project public {_LICENSE}|lppl)"),
    ("mpl", NAME, "mozilla", f"mozilla public {_LICENSE}"),
    (
        "mpl-1.1",
        VERSION,
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        VERSION,
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-2.0",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("ms-rl", NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
    ("npl-1.1", NAME, "netscape", f"netscape public {_LICENSE}"),
    ("osl", NAME, "software", f"open software {_LICENSE}"),
    (
        "osl-3.0",
        VERSION,
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    ("qpl-1.0", NAME, "q", f"q public {_LICENSE}"),
    ("rpl-1.5", NAME, "reciprocal", f"reciprocal public {_LICENSE}"),
    ("sissl", NAME, "sun", f"sun industry standards source {_LICENSE}"),
    ("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("spl-1.0", NAME, "sun", f"sun public {_LICENSE}"),
)

_CONTENT_AND_DATA = (
    ("c-uda-1.0", NAME, "computational", "computational use of data agreement"),
    ("cc", MENTION, "commons", f"creative commons {_LICENSE}d?"),
    ("cc-pdm-1.0", VERSION, "domain", "public domain mark"),
    ("cc-pdm-1.0", ADDRESS, "publicdomain", "creativecommons org publicdomain mark"),
    (
        "cc0-1.0",
        VERSION,
        "cc0",
        "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0-1.0", VERSION, "commons cc", "(?:creative commons|cc) zero"),
    ("cc0-1.0", ADDRESS, "publicdomain", "creativecommons org publicdomain zero"),
    (
        "cc0-1.0",
        WORDING,
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cdla-permissive",
        NAME,
        "permissive",
        f"(?:cdla|data {_LICENSE} agreement) permissive",
    ),
    ("cdla-sharing", NAME, "sharing", f"(?:cdla|data {_LICENSE} agreement) sharing"),
    ("dl-de-by-2.0", NAME, "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", NAME, "datenlizenz", "datenlizenz deutschland zero"),
    (
        "etalab-2.0",
        NAME,
        "ouverte etalab",
        f"(?:licence ouverte|etalab open {_LICENSE})",
    ),
    ("lal-1.3", NAME, "art", f"(?:free art {_LICENSE}|licence art libre)"),
    ("nlod", NAME, "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("o-uda-1.0", NAME, "agreement", "open use of data agreement"),
    ("odbl-1.0", NAME, "database odbl", f"(?:open database {_LICENSE}|odbl)"),
    (
        "odc-by-1.0",
        NAME,
        "commons odc",
        f"(?:open data commons attribution {_LICENSE}|odc by)",
    ),
    ("odc-by-1.0", ADDRESS, "opendatacommons", "opendatacommons org licenses by"),
    ("ofl-1.1", NAME, "font", f"(?:sil )?open font {_LICENSE}"),
    ("ofl-1.1", ADDRESS, "ofl", "scripts sil org ofl"),
    ("ogl-canada-2.0", VERSION, "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", NAME, "government", f"open government {_LICENSE}"),
    ("ogl-uk", WORDING, "sector", "contains public sector information licensed under"),
    ("open-game", NAME, "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("opl-uk-3.0", NAME, "parliament", f"open parliament {_LICENSE}"),
    ("opubl-1.0", NAME, "publication", f"open publication {_LICENSE}"),
    (
        "pddl-1.0",
        VERSION,
        "dedication pddl",
        f"(?:public domain dedication and {_LICENSE}|pddl)",
    ),
    (
        "public-domain",
        NAME,
        "domain",
        "(?:released|placed) in(?:to)? the public domain",
    ),
    ("public-domain", NAME, "domain", "dedicated to the public domain"),
    (
        "public-domain",
        NAME,
        "domain",
        "this (?:work|file|code|image|text) is in the public domain",
    ),
    ("public-domain", NAME, "gemeinfrei", "ist gemeinfrei"),
    (
        "public-domain",
        WORDING,
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    ("unlicense", NAME, "unlicense", "(?:the|identifier) unlicense|unlicense org"),
    (
        "unlicense",
        WORDING,
        "unencumbered",
        "unencumbered software released into the public domain",
    ),
)

_RESTRICTED = (
    ("busl-1.1", NAME, "business busl", f"(?:business source {_LICENSE}|busl 1 1)"),
    ("commons-clause", CLAUSE, "commons", "commons clause"),
    ("elastic-2.0", NAME, "elastic", f"elastic {_LICENSE}"),
    ("fsl-1.1", NAME, "functional", f"functional source {_LICENSE}"),
    ("hippocratic", NAME, "hippocratic", f"hippocratic {_LICENSE}"),
    ("no-ai-training", CLAUSE, "noai", "noai"),
    (
        "no-ai-training",
        CLAUSE,
        "train",
        f"not be used to train{_word_gap_pattern(3)}(?:ai|models?)",
    ),
    (
        "no-ai-training",
        CLAUSE,
        "mining",
        f"reserved including{_word_gap_pattern(3)}text and data mining",
    ),
    (
        "no-derivatives",
        WORDING,
        "derivative",
        "(?:may|must) not (?:create|make) derivative works",
    ),
    ("no-redistribution", WORDING, "rewritten", "broadcast rewritten or redistributed"),
    (
        "no-redistribution",
        WORDING,
        "redistribute",
        "(?:do|may|must) not (?:copy or )?redistribute",
    ),
    (
        "non-commercial",
        WORDING,
        "commercial",
        "for (?:personal (?:and )?)?non commercial use only",
    ),
    (
        "non-commercial",
        WORDING,
        "commercial",
        "commercial use is (?:strictly )?prohibited",
    ),
    ("openrail", NAME, "openrail rail", "(?:openrail|open rail m)"),
    ("polyform-noncommercial", NAME, "polyform", "polyform noncommercial"),
    ("polyform-shield", NAME, "polyform", "polyform shield"),
    ("polyform-small-business", NAME, "polyform", "polyform small business"),
    ("proprietary", NAME, "agreement eula", f"(?:end user {_LICENSE} agreement|eula)"),
    ("proprietary", WORDING, "proprietary", "proprietary and confidential"),
    ("proprietary", WORDING, "proprietary", "confidential and proprietary"),
    (
        "proprietary",
        WORDING,
        "prohibited",
        f"unauthori[sz]ed copying{_word_gap_pattern(12)}prohibited",
    ),
    ("prosperity", NAME, "prosperity", f"prosperity public {_LICENSE}"),
    (
        "research-only",
        WORDING,
        "research",
        "for (?:academic )?research (?:purposes|use) only",
    ),
    ("reserved", NAME, "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", NAME, "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", NAME, "droits", "tous droits r[éÉ]serv[éÉ]s"),
    ("reserved", NAME, "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", NAME, "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", NAME, "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", NAME, "защищены", "[вВ]се права защищены"),
    (
        "reserved",
        WORDING,
        "reproduced",
        f"no part of this{_word_gap_pattern(3)}may be reproduced",
    ),
    ("sspl-1.0", NAME, "server sspl", f"(?:server side public {_LICENSE}|sspl)"),
)

# Statements that a license does not apply, and false positives that resemble license names.
_ABBREVIATED = "[al]?gpl(?:v[23])?|cc by(?: nc| sa| nd){0,2}"
_NAMED = f"(?:the |an? )?(?:gnu )?(?:{_ABBREVIATED}|(?:[^ ]+ ){{1,4}}?{_LICENSE})"
_DENIALS = (
    (
        None,
        DENIAL,
        "under",
        f"(?:not|no longer) (?:{_LICENSE}d|released) under {_NAMED}",
    ),
    (None, DENIAL, "compatible incompatible", f"(?:in)?compatible with {_NAMED}"),
    (None, DENIAL, "cc", "cc by (?:e ?mail|mistake|accident|default)"),
)

# GNU licenses as (label, keywords, name pattern, published versions).
_GNU = (
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)", ("1 0", "3 0")),
    ("gfdl", "documentation", f"free documentation {_LICENSE}", ("1 1", "1 2", "1 3")),
    ("gpl", "general", f"general public {_LICENSE}", ("1 0", "2 0", "3 0")),
    (
        "lgpl",
        "lesser library",
        f"(?:lesser|library) (?:general public {_LICENSE}|gpl)",
        ("2 0", "2 1", "3 0"),
    ),
)

# Creative Commons licenses by condition codes, and the full-name pattern for each condition.
_CREATIVE_COMMONS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CONDITIONS = {
    "by": "(?:attribution|namensnennung|atribución)",
    "nc": "(?:non ?commercial|nicht kommerziell|no ?comercial)",
    "nd": "(?:no ?deriv(?:s|atives|ative works)|keine bearbeitung(?:en)?|sin ?derivadas)",
    "sa": "(?:share ?alike|weitergabe unter gleichen bedingungen|compartir ?igual)",
}


def _gnu_rules() -> Iterator[Rule]:
    for acronym, name_keywords, name_pattern, versions in _GNU:
        yield Rule(acronym, NAME, name_keywords, f"(?:gnu )?{name_pattern}")
        yield Rule(acronym, MENTION, acronym, f"(?:gnu )?{acronym}")
        acronym_pattern = f"{acronym}(?: {_VERSION_PREFIX}|v)?"
        for version in versions:
            label = f"{acronym}-{version.replace(' ', '.')}"
            number_pattern = version.replace(" 0", "(?: 0)?")
            keywords = f"{name_keywords} {acronym} {acronym}{version[0]} {acronym}v{version[0]}"
            versioned_pattern = f"(?:gnu )?(?:{name_pattern} (?:{_BY_FSF} (?:either )?)?{_VERSION_PREFIX}|{acronym_pattern}){number_pattern}"
            yield Rule(label, VERSION, keywords, versioned_pattern)
            or_later_pattern = f"{versioned_pattern} (?:of the {_LICENSE} )?{_OR_LATER}"
            yield Rule(f"{label}-or-later", WORDING, keywords, or_later_pattern)


def _creative_commons_rules() -> Iterator[Rule]:
    for conditions in _CREATIVE_COMMONS:
        label = f"cc-{conditions.replace(' ', '-')}"
        name_pattern = " ".join(
            _CONDITIONS[condition] for condition in conditions.split()
        )
        if conditions != "by":
            yield Rule(label, NAME, "cc", f"cc {conditions}")
        yield Rule(
            label, NAME, "commons", f"creative commons (?:{name_pattern}|{conditions})"
        )
        yield Rule(label, VERSION, "cc", f"cc {conditions} [1-4] [05]")
        yield Rule(
            label,
            ADDRESS,
            "creativecommons",
            f"creativecommons org licenses {conditions}",
        )


# When two rules of equal priority match the same words, the earlier one takes precedence.
RULES = (
    *BASE_RULES,
    *_gnu_rules(),
    *_creative_commons_rules(),
    *(
        Rule(*row)
        for row in _PERMISSIVE + _COPYLEFT + _CONTENT_AND_DATA + _RESTRICTED + _DENIALS
    ),
)
