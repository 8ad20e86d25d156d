"""Detection rules for licenses and other terms of use, in priority order.

Each pattern is a regular expression matched against normalized text (lowercase words joined by single
spaces), so "Apache-2.0" becomes "apache 2 0". Patterns match whole words only. A rule's keyword must
appear in every match and acts as a prefilter: the pattern runs only on texts containing that word.
"""

from typing import NamedTuple

# Where matches overlap, the higher priority wins.
HINT, FAMILY, EXACT, DENIAL = 1, 2, 3, 4


class Rule(NamedTuple):
    """A license detection rule. A rule without a label only suppresses overlapping matches."""

    label: str | None
    keyword: str
    pattern: str
    priority: int


def _version(version: str) -> str:
    """Build a version regex: "2.0" also matches "v2" and "version 2.0", but not the prefix of "2.1"."""
    major, minor = version.split(".")
    return f"(?:version |v ?)?{major}" + (
        "(?: 0|(?! [0-9] ))" if minor == "0" else f" {minor}"
    )


_LICENSE = "licen[sc]e"
_LICENSED_UNDER = (
    "(?:licen[sc]ed|released|distributed|available|published|provided|offered) under"
)
_PUBLISHED_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"general public {_LICENSE}"
_CC = "(?:creative commons|cc) attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Basic literal phrases for three common licenses.
PLAIN_PHRASES = (
    Rule("mit", "mit", "under the mit license", EXACT),
    Rule("apache-2", "apache", "apache license version 2", EXACT),
    Rule("cc-by-nc", "nc", "cc by nc", EXACT),
)

_DENIALS = [
    (
        None,
        "under",
        f"(?:not|never|no longer|isn t|aren t) {_LICENSED_UNDER} (?:the |a |an )?(?:terms of the )?(?:gnu )?[^ ]+",
    ),
    (None, "incompatible", "incompatible with (?:the )?(?:gnu )?[^ ]+"),
    (None, "unlike", f"unlike (?:the )?(?:[^ ]+ ){{1,3}}{_LICENSE}"),
    (
        None,
        "domain",
        "(?:not|never|no longer|isn t|aren t) (?:yet )?in the public domain",
    ),
]

_PERMISSIVE = [
    ("mit", "mit", f"mit (?:x11 |expat )?{_LICENSE}d?"),
    ("mit", "mit", f"{_LICENSE} (?:identifier )?mit"),
    ("mit", "mit", "opensource org licenses? mit"),
    ("mit", "mit", "(?:licencia|licença|licenza) mit|der mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit-0",
        "mit",
        f"(?:{_LICENSE} identifier )?mit (?:no attribution|0 {_LICENSE})|{_LICENSE} identifier mit 0",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("apache-2", "apache", f"apache (?:software )?(?:{_LICENSE} )?{_version('2.0')}"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-2", "apache2", f"apache2 {_LICENSE}"),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2-llvm",
        "llvm",
        f"apache (?:{_LICENSE} )?{_version('2.0')} with llvm exceptions?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?(?:{_LICENSE} )?{_version('1.1')}"),
    ("apache-1", "apache", f"apache (?:software )?{_LICENSE} {_version('1.0')}"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("bsd-1-clause", "bsd", "bsd 1 clause"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd", "simplified bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd"),
    (
        "bsd-3-clause",
        "endorse",
        "contributors may be used to endorse or promote products derived from this software",
    ),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd"),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE} (?:identifier )?isc"),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|{_LICENSE} (?:identifier )?zlib"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("bsl-1", "bsl", "bsl 1 0"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("ncsa", "ncsa", f"(?:illinois )?ncsa (?:open source )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("python-2", "python", f"python software foundation {_LICENSE}"),
    ("python-2", "psf", f"psf (?:{_LICENSE}|2 0)"),
    (
        "php-3",
        "php",
        f"php {_LICENSE} (?:version |v ?)?3|version 3 01? of the php {_LICENSE}",
    ),
    ("ruby", "ruby", f"ruby {_LICENSE}|same terms as ruby"),
    ("perl", "perl", "under the same terms as (?:the )?perl"),
    ("artistic-1", "artistic", f"artistic (?:{_LICENSE} )?{_version('1.0')}"),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_version('2.0')}"),
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_version('2.1')}"),
    ("afl-3", "academic", f"academic free {_LICENSE} {_version('3.0')}"),
    ("afl-3", "afl", "afl 3 0"),
    ("ecl-2", "educational", f"educational community {_LICENSE} {_version('2.0')}"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("upl-1", "upl", "upl 1 0"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}"),
    (
        "mulanpsl-2",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_version('2.0')}",
    ),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    (
        "openssl",
        "openssl",
        f"openssl {_LICENSE}|developed by the openssl project for use in the openssl toolkit",
    ),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}|unicode dfs 201[56]"),
    (
        "w3c",
        "w3c",
        f"w3c software (?:notice )?and (?:document )?(?:notice and )?{_LICENSE}",
    ),
    ("hpnd", "disclaimer", "historical permission notice and disclaimer"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("tcl", "tcl", f"tcl (?:tk )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    ("beerware", "beerware", "beerware"),
    ("wtfpl", "wtfpl", "wtfpl"),
]

_COPYLEFT = [
    ("gpl-1", "general", f"{_GPL} {_PUBLISHED_BY_FSF}{_version('1.0')}"),
    ("gpl-2", "general", f"{_GPL} (?:gpl )?{_PUBLISHED_BY_FSF}{_version('2.0')}"),
    ("gpl-2", "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-2", "gpl", f"gpl {_version('2.0')}"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl-2", "gpl2", "gpl2"),
    (
        "gpl-2-classpath",
        "classpath",
        "(?:(?:gplv2|gpl 2 0|gpl 2) (?:only )?with (?:the )?)?classpath exception",
    ),
    ("gpl-2-syscall", "syscall", "gpl 2 0 (?:only |or later )?with linux syscall note"),
    ("gpl-3", "general", f"{_GPL} (?:gpl )?{_PUBLISHED_BY_FSF}{_version('3.0')}"),
    ("gpl-3", "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-3", "gpl", f"gpl {_version('3.0')}"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gpl-3", "gpl3", "gpl3"),
    ("gpl-3-gcc", "gcc", "gcc runtime library exception"),
    ("lgpl-2", "general", f"library {_GPL} {_PUBLISHED_BY_FSF}{_version('2.0')}"),
    ("lgpl-2", "lesser", f"lesser {_GPL} {_PUBLISHED_BY_FSF}{_version('2.0')}"),
    ("lgpl-2", "lgpl", f"lgpl {_version('2.0')}"),
    ("lgpl-2", "lgplv2", "lgplv2"),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser {_GPL} (?:lgpl )?{_PUBLISHED_BY_FSF}{_version('2.1')}",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_version('2.1')}"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-3",
        "lesser",
        f"lesser {_GPL} (?:lgpl )?{_PUBLISHED_BY_FSF}{_version('3.0')}",
    ),
    ("lgpl-3", "lgpl", f"lgpl {_version('3.0')}"),
    ("lgpl-3", "lgplv3", "lgplv3"),
    ("agpl-1", "affero", f"affero {_GPL} {_version('1.0')}"),
    (
        "agpl-3",
        "affero",
        f"affero (?:{_GPL}|gpl) (?:agpl )?{_PUBLISHED_BY_FSF}{_version('3.0')}",
    ),
    ("agpl-3", "agpl", f"agpl {_version('3.0')}"),
    ("agpl-3", "agplv3", "agplv3"),
    ("mpl-1", "mozilla", f"mozilla public {_LICENSE} {_version('1.0')}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_version('1.1')}"),
    ("mpl-1.1", "mpl", f"mpl {_version('1.1')}"),
    ("mpl-2", "mozilla", f"mozilla public {_LICENSE} {_version('2.0')}"),
    ("mpl-2", "mpl", f"mpl {_version('2.0')}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl-1", "eclipse", f"eclipse public {_LICENSE} {_version('1.0')}"),
    ("epl-1", "epl", "epl (?:1 0|v10)"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_version('2.0')}"),
    ("epl-2", "epl", "epl (?:2 0|v20)"),
    ("cpl-1", "common", f"common public {_LICENSE}"),
    ("cpal-1", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("cddl-1", "cddl", f"cddl {_version('1.0')}"),
    ("cddl-1.1", "cddl", f"cddl {_version('1.1')}"),
    ("eupl-1.1", "eupl", f"eupl {_version('1.1')}"),
    ("eupl-1.2", "eupl", f"eupl {_version('1.2')}"),
    ("osl-3", "software", f"open software {_LICENSE} {_version('3.0')}"),
    ("osl-3", "osl", "osl 3 0"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_version('2.1')}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("qpl-1", "qpl", "qpl 1 0"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("lppl", "lppl", "lppl 1 [0-3][a-c]?"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
]

_CONTENT_AND_DATA = [
    ("cc-by", "cc", "cc by"),
    ("cc-by", "attribution", _CC),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by", "atribución", "creative commons atribución"),
    ("cc-by", "reconocimiento", "creative commons reconocimiento"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "attribution", f"(?:{_CC}|attribution) {_SA}"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "compartirigual",
        "(?:creative commons )?(?:atribución|reconocimiento) compartirigual",
    ),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "attribution", f"(?:{_CC}|attribution) {_ND}"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    ("cc-by-nc", "attribution", f"(?:{_CC}|attribution) {_NC}"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nc",
        "nocomercial",
        "(?:creative commons )?(?:atribución|reconocimiento) nocomercial",
    ),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"(?:{_CC}|attribution) {_NC} {_SA}"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"(?:{_CC}|attribution) {_NC} {_ND}"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense|unlicense org"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("gfdl-1.1", "documentation", f"free documentation {_LICENSE} {_version('1.1')}"),
    ("gfdl-1.2", "documentation", f"free documentation {_LICENSE} {_version('1.2')}"),
    ("gfdl-1.3", "documentation", f"free documentation {_LICENSE} {_version('1.3')}"),
    ("gfdl-1.3", "gfdl", f"gfdl {_version('1.3')}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ofl", "ofl", "ofl 1 [01]"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("odbl", "odbl", "odbl"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "odc", "odc by"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
]

_RESTRICTED = [
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("sspl-1", "server", f"server side public {_LICENSE}"),
    ("sspl-1", "sspl", "sspl"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_version('2.0')}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("openrail", "rail", f"open rail m|rail {_LICENSE}"),
]

# Licenses named without a version, and terms of use that are not a named license.
_FAMILIES = [
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    ("artistic", "artistic", f"under the (?:terms of the )?artistic {_LICENSE}"),
    ("gpl", "general", _GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    ("gpl", "publique", "licence publique générale"),
    ("gpl", "pública", "licencia pública general"),
    ("lgpl", "general", f"(?:lesser|library) {_GPL}"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", f"affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "documentation", f"free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|(?:licence|licencia) creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "все права защищены"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use) (?:[^ ]+ ){0,10}prohibited",
    ),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial",
        "(?:non commercial (?:use|purposes) only|not for commercial use)",
    ),
    ("non-commercial", "noncommercial", "noncommercial (?:use|purposes) only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-text-mining",
        "mining",
        "(?:rights for|including those for|no) text and data mining",
    ),
]

# Generic license and copyright indicators. These count only where no rule above overlaps them.
_HINTS = [
    ("unknown-license", "under", f"{_LICENSED_UNDER} (?:[^ ]+ ){{1,6}}?{_LICENSE}"),
    ("unknown-license", "spdx", "spdx license identifier [^ ]+"),
    ("unknown-license", "lizenziert", "lizenziert unter (?:der |einer )?[^ ]+"),
    ("unknown-license", "licence", "sous licence [^ ]+"),
    ("unknown-license", "licencia", "bajo (?:la |una )?licencia [^ ]+"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
]

RULES = (
    *(Rule(*rule, DENIAL) for rule in _DENIALS),
    *PLAIN_PHRASES,
    *(
        Rule(*rule, EXACT)
        for rule in _PERMISSIVE + _COPYLEFT + _CONTENT_AND_DATA + _RESTRICTED
    ),
    *(Rule(*rule, FAMILY) for rule in _FAMILIES),
    *(Rule(*rule, HINT) for rule in _HINTS),
)
