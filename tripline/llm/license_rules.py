"""License detection rules, in descending order of confidence.

Each entry holds a label, the keywords a text must contain for the rule to be evaluated, and a regex
that matches whole words. Rules run on lower-cased words joined by single spaces, so "GPL-2.0"
becomes ``gpl 2 0`` and "gnu.org/licenses" becomes ``gnu org licenses``. Labels follow the SPDX
identifiers, omitting the version when the matched text does not determine it.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule. It needs at least one keyword, and every match must contain all of them."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


# Phrases from a license's text or its standard notice.
_LICENSE_TEXT_RULES = (
    (
        "0bsd",
        "hereby fee",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "afl",
        "academic authorship",
        "this academic free license the license applies to any"
        " original work of authorship",
    ),
    (
        "agpl-3.0",
        "cooperation server",
        "cooperation with the community in the case of network" " server software",
    ),
    (
        "apache-1.1",
        "apache foundation",
        "product includes software developed by the apache" " software foundation",
    ),
    (
        "apache-2.0",
        "apache compliance",
        r"apache license version 2 0 the \S+ you may not use this"
        " file except in compliance",
    ),
    (
        "apache-2.0",
        "apache asf",
        "licensed to the apache software foundation asf under one",
    ),
    (
        "apache-2.0",
        "reproduction definitions",
        "terms and conditions for use reproduction and" " distribution 1 definitions",
    ),
    ("artistic-1.0", "semblance", "maintains some semblance of artistic control"),
    (
        "artistic-2.0",
        "artistic maintains",
        "maintains some artistic control over the development",
    ),
    (
        "beerware",
        "beer stuff",
        "you think this stuff is worth it you can buy (me|us) a beer",
    ),
    (
        "blueoak-1.0.0",
        "everyone permission",
        "gives everyone as much permission to work with this" " software as possible",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-2-clause",
        "materials distribution",
        "other materials provided with the distribution" " this software is provided",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (\S+ ){1,20}used to endorse or promote",
    ),
    (
        "bsd-3-clause-clear",
        "patent implied",
        "no express or implied licenses to any party s patent" " rights are granted",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or" " use of this software",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        "hereby granted free of charge to any person or organization"
        " obtaining a copy",
    ),
    (
        "busl-1.1",
        "anniversary",
        "effective on the change date or the fourth anniversary",
    ),
    ("cc0-1.0", "affirmer", "affirmer hereby overtly fully permanently irrevocably"),
    (
        "cc0-1.0",
        "waived neighboring",
        "waived all copyright and related or neighboring rights",
    ),
    ("cddl", "cddl header", "include this cddl header in each file"),
    (
        "cecill",
        "cecill french",
        "governed by the cecill (b |c )?license under french law",
    ),
    (
        "commons-clause",
        "grant sell",
        "does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted managed",
        "may not provide the software to third parties as a hosted"
        " or managed service",
    ),
    (
        "epl",
        "eclipse accompanying",
        "accompanying (program is provided|materials are made"
        " available) under the terms of (the|this) eclipse",
    ),
    (
        "eupl",
        "commission eupl",
        "approved by the european commission subsequent versions of the" " eupl",
    ),
    (
        "fsfap",
        "royalty medium",
        "with or without modification are permitted in any medium without" " royalty",
    ),
    (
        "fsful",
        "unlimited foundation",
        "free software foundation gives unlimited permission",
    ),
    ("gfdl", "invariant", "with (no|the) invariant sections"),
    (
        "gpl-2.0",
        "licenses freedom",
        "the licenses for most software are designed to take away your"
        " freedom to share and change it by contrast the gnu general public license is",
    ),
    (
        "gpl-3.0",
        "copyleft gnu",
        "gnu general public license is a free copyleft license",
    ),
    (
        "hpnd",
        "supporting documentation",
        "that both (that|the) copyright notice and this permission"
        " notice appear in supporting documentation",
    ),
    (
        "ijg",
        "jpeg independent",
        "based in part on the work of the independent jpeg group",
    ),
    (
        "isc",
        "hereby fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "evil software", "the software shall be used for good not evil"),
    (
        "lgpl-2.1",
        "lesser designated",
        "lesser general public license applies to some specially"
        " designated software",
    ),
    (
        "lgpl-3.0",
        "lesser incorporates",
        "gnu lesser general public license incorporates the terms"
        " and conditions of version 3( of the gnu general public license)?",
    ),
    (
        "mit",
        "hereby obtaining",
        "permission is hereby granted free of charge to any person" " obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "shall be included in all copies or substantial portions of" " the software",
    ),
    (
        "mit-0",
        "furnished",
        "to whom the software is furnished to do so the software is provided",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ms-pl",
        "governs accompanying",
        "this license governs use of the accompanying software",
    ),
    ("ms-rl", "reciprocal", "reciprocal grants for any file you distribute"),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    (
        "ofl",
        "font stimulate",
        "stimulate worldwide development of collaborative font projects",
    ),
    (
        "openssl",
        "openssl",
        "product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "hereby agreement",
        "without fee and without a written agreement is hereby" " granted",
    ),
    (
        "proprietary",
        "copying prohibited",
        r"unauthori[sz]ed copying (\S+ ){1,10}prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "psf-2.0",
        "python agreement",
        "license agreement is between the python software foundation",
    ),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium advertising",
        "name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs at which licenses are published.
_URL_RULES = (
    ("agpl", "gnu agpl", "gnu org licenses agpl"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("bsd", "opensource bsd", "opensource org licenses? bsd license"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cecill", "cecill info", "cecill info"),
    ("epl-1.0", "eclipse epl", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl (v20|2 0)"),
    ("gfdl", "gnu fdl", "gnu org (licenses|copyleft) fdl"),
    ("gpl", "gnu gpl", "gnu org (licenses|copyleft) gpl (html|txt)"),
    ("lgpl", "gnu org", "gnu org (licenses lgpl|copyleft lesser) (html|txt)"),
    ("lppl", "latex lppl", "latex project org lppl"),
    ("mit", "opensource mit", "opensource org licenses? mit( license)?"),
    ("mit", "mit license org", "mit license org"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("php", "php net license", "php net license"),
    ("unicode", "unicode org", "unicode org (copyright html|license txt|terms of use)"),
    ("unlicense", "unlicense org", "unlicense org"),
    (
        "w3c",
        "w3 consortium",
        "w3 org consortium legal ([0-9]+ )?copyright (software|documents)",
    ),
)

_LICENSE = "licen[sc]e"
_VERSION = "(version |ver |v ?)?"
_OR_LATER = "or (at your option )?(any )?(later|newer|higher)"
_PUBLISHED_BY_FSF = "as published by the free software foundation (either )?version"
_ATTRIBUTION = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(s|atives|ative works)"
_SA = "share ?alike"
_GPL = f"gnu general public {_LICENSE}"
_GPL_VERSION = f"{_GPL} ({_PUBLISHED_BY_FSF} |(gpl )?{_VERSION})"
_LGPL = f"(gnu )?(lesser|library) general public {_LICENSE}"
_AGPL = f"(gnu )?affero (gnu )?general public {_LICENSE}"

# Full license names, in English or in an official translation.
_NAME_RULES = (
    ("afl", "academic", f"academic free {_LICENSE}"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL} {_PUBLISHED_BY_FSF} 3 of the license {_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"{_AGPL} {_VERSION}3( 0)?"),
    ("agpl", "affero", _AGPL),
    ("apache-1.0", "apache", f"apache (software )?{_LICENSE} {_VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (software )?{_LICENSE} {_VERSION}2( 0)?"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION}1( 0)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2( 0)?"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("bsd-2-clause", "bsd", f"(simplified|(2|two) clause) bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(new|modified|revised|(3|three) clause) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(original|old|(4|four) clause) bsd {_LICENSE}"),
    ("0bsd", "bsd zero", f"(bsd zero clause|zero clause bsd)( {_LICENSE})?"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business source", f"business source {_LICENSE}"),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("cc-by-nc-nd", "commons attribution", f"{_ATTRIBUTION} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons attribution", f"{_ATTRIBUTION} {_NC} {_SA}"),
    ("cc-by-nc", "commons attribution", f"{_ATTRIBUTION} {_NC}"),
    ("cc-by-nd", "commons attribution", f"{_ATTRIBUTION} {_ND}"),
    ("cc-by-sa", "commons attribution", f"{_ATTRIBUTION} {_SA}"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-nd",
        "commerciale",
        "attribution pas d.utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-sa",
        "commerciale",
        "attribution pas d.utilisation commerciale partage dans les",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d.utilisation commerciale"),
    ("cc-by-nd", "attribution modification", "attribution pas de modification"),
    (
        "cc-by-sa",
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    ("cc-by-nc-nd", "atribución", "atribución no ?comercial sin ?derivadas"),
    ("cc-by-nc-sa", "atribución", "atribución no ?comercial compartir ?igual"),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc-by-nd", "atribución", "atribución sin ?derivadas"),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    (
        "cc-by",
        "commons",
        "creative commons (attribution|namensnennung|atribución|reconocimiento)",
    ),
    ("cc-pdm-1.0", "domain mark", "public domain mark"),
    ("cc0-1.0", "commons", "creative commons (zero|cc0|public domain dedication)"),
    ("cddl", "common distribution", f"common development and distribution {_LICENSE}"),
    ("cdla-permissive", "permissive", "community data license agreement permissive"),
    ("cdla-sharing", "community sharing", "community data license agreement sharing"),
    ("commons-clause", "commons clause", f"commons clause {_LICENSE} condition"),
    ("cpal-1.0", "common attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", "common public", f"common public {_LICENSE}"),
    ("cpol", "project open", f"code project open {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2( 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1( 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2( 0)?"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {_LICENSE}"),
    (
        "etalab",
        "licence ouverte",
        f"licence ouverte (open licence|etalab|{_VERSION}[12] 0)",
    ),
    ("eupl", "european union", f"european union public {_LICENSE}"),
    ("fsl", "functional source", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype (project )?{_LICENSE}"),
    (
        "gfdl-1.2",
        "gnu documentation",
        f"gnu free documentation {_LICENSE} {_VERSION}1 2",
    ),
    (
        "gfdl-1.3",
        "gnu documentation",
        f"gnu free documentation {_LICENSE} {_VERSION}1 3",
    ),
    ("gfdl", "gnu documentation", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gnu dokumentation", "gnu lizenz für freie dokumentation"),
    ("gpl-2.0-or-later", "gnu", f"{_GPL_VERSION}2( 0| of the license)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gnu", f"{_GPL_VERSION}3( 0| of the license)? {_OR_LATER}"),
    ("gpl-1.0", "gnu", f"{_GPL} (version |v ?)1( 0)?"),
    ("gpl-2.0", "gnu", f"{_GPL_VERSION}2( 0)?|version 2 of the {_GPL}"),
    ("gpl-3.0", "gnu", f"{_GPL_VERSION}3( 0)?|version 3 of the {_GPL}"),
    ("gpl", "gnu publique", "licence publique générale gnu"),
    ("gpl", "gnu licencia", "licencia pública general (de )?gnu"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    (
        "lgpl-2.1-or-later",
        "general public",
        f"{_LGPL} {_PUBLISHED_BY_FSF} 2 1 of the license {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "general public",
        f"{_LGPL} {_PUBLISHED_BY_FSF} 3 of the license {_OR_LATER}",
    ),
    ("lgpl-2.1", "general public", f"{_LGPL} {_VERSION}2 1"),
    ("lgpl-2.0", "general public", f"{_LGPL} {_VERSION}2( 0)?"),
    ("lgpl-3.0", "general public", f"{_LGPL} {_VERSION}3( 0)?"),
    ("lgpl", "general public", f"{_LGPL}|lesser {_GPL}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "expat", f"(mit )?expat {_LICENSE}"),
    ("mit", "mit under", f"under (the terms of )?(the|an) mit( style)?( {_LICENSE})?"),
    ("mit-0", "mit attribution", "(under the )?mit no attribution"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2( 0)?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (permissive software {_LICENSE}|psl)"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "illinois", f"university of illinois (ncsa )?open source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons attribution", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"(sil )?open font {_LICENSE}"),
    ("ogl-canada", "government canada", "open government licence canada"),
    ("ogl-uk", "government licence", "open government licence"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (and )?{_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python foundation", f"python software foundation {_LICENSE}"),
    ("qpl-1.0", "q public", f"q public {_LICENSE}"),
    ("rail", "responsible", f"responsible ai {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (s )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (public )?{_LICENSE}"),
    ("spl-1.0", "sun public", f"sun public {_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (inc )?{_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("w3c", "w3c", f"w3c (software |document |and |notice ){{1,5}}{_LICENSE}"),
    ("x11", "x11", f"(mit )?x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# Short identifiers, as in SPDX tags and package metadata.
_IDENTIFIER_RULES = (
    ("0bsd", "0bsd", "0bsd"),
    ("afl", "afl", "afl [123] [012]"),
    ("agpl-3.0-or-later", "agpl", f"agpl {_VERSION}3( 0)? {_OR_LATER}"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION}3( 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "apache-2.0",
        "apache",
        f"(identifier|{_LICENSE}|under( the)?) apache {_VERSION}2( 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION}2( 0)? {_LICENSE}d?"),
    ("artistic-2.0", "artistic", "artistic 2 0"),
    ("bsd-2-clause-patent", "bsd patent", "bsd 2 clause (plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd (2|two) clause"),
    ("bsd-3-clause-clear", "bsd clear", "bsd 3 clause clear"),
    ("bsd-3-clause", "bsd", "bsd (3|three) clause"),
    ("bsd-4-clause", "bsd", "bsd (4|four) clause"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("cc-by-nc-nd", "cc nc", "cc by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc nc", "cc by nc sa"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?"),
    ("cddl", "cddl", "cddl 1 [01]"),
    ("cecill", "cecill", "cecill ([bc]|[12] [01])"),
    ("epl-1.0", "epl", f"epl {_VERSION}1 0"),
    ("epl-2.0", "epl", f"epl {_VERSION}2 0"),
    ("eupl", "eupl", f"eupl {_VERSION}1 [012]"),
    ("gfdl-1.2", "gfdl", f"gfdl {_VERSION}1 2"),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION}1 3"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION}2( 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION}3( 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {_OR_LATER}"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION}2( 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION}3( 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("isc", "isc", f"(identifier|{_LICENSE}) isc"),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {_VERSION}2 1 {_OR_LATER}"),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {_VERSION}3( 0)? {_OR_LATER}"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION}3( 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("mit-0", "mit spdx", "spdx license identifier mit 0"),
    ("mit", "mit spdx", "spdx license identifier mit"),
    ("mit", "mit apache", "mit(?= (or|and) apache)|(?<=apache 2 0 or )mit"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2( 0)?"),
    ("ms-pl", "ms pl", "ms pl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("ofl", "ofl", "ofl 1 [01]"),
    ("osl", "osl", "osl [123] [01]"),
    ("rail", "openrail", "openrail"),
    ("sspl-1.0", "sspl", f"sspl {_VERSION}1( 0)?"),
    ("unlicense", "unlicense", f"(the|identifier|{_LICENSE}) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"(identifier|{_LICENSE}) zlib"),
)

# Statements that reserve or waive rights without naming a license.
_STATEMENT_RULES = (
    ("all-rights-reserved", "rights reserved", "all rights (are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (les )?droits (sont )?r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", "todos los derechos (están )?reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "все права защищены"),
    (
        "no-data-mining",
        "mining reserved",
        r"reserved including (\S+ ){0,3}text and data mining",
    ),
    (
        "no-data-mining",
        "mining",
        "data mining is (not permitted|(strictly )?prohibited)",
    ),
    ("no-redistribution", "redistribute", "(do|may|must) not (copy or )?redistribute"),
    ("non-commercial", "only", f"for (personal (and )?)?{_NC} (use|purposes) only"),
    ("proprietary", "proprietary confidential", "proprietary and confidential"),
    ("proprietary", "proprietary confidential", "confidential and proprietary"),
    ("proprietary", "user agreement", f"end user {_LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (in|into|to) the public domain",
    ),
    ("public-domain", "domain", r"this \S+ is in the public domain"),
    ("public-domain", "gemeinfrei", "(ist|sind) gemeinfrei"),
)

# Literal phrases for the four most common license families, keyed by label.
FAMILY_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# License family names, which may be passing mentions rather than license declarations.
_MENTION_RULES = (
    *((label, phrase, phrase) for label, phrase in FAMILY_PHRASES.items()),
    ("agpl", "agpl", "(gnu|the) agpl"),
    (
        "apache",
        "apache",
        "apache (software license|licence|lizenz)|licen(ce|cia) apache",
    ),
    ("bsd", "bsd", f"bsd (style |like )?{_LICENSE}d?"),
    ("creative-commons", "commons", f"creative commons ({_LICENSE}|lizenz)"),
    ("gfdl", "gfdl", "(gnu|the) gfdl"),
    ("gpl", "gnu", f"gnu (gpl|general public licence|public {_LICENSE})"),
    ("gpl", "gpl", f"under (the )?gpl|gpl {_LICENSE}d?"),
    ("lgpl", "lgpl", "(gnu|the) lgpl"),
    ("mit", "mit licensed", "mit licensed|licensed under mit"),
    ("mit", "mit licence", "mit licence|licence mit"),
)

RULES = tuple(
    Rule(label, tuple(keywords.split()), pattern, confidence)
    for entries, confidence in (
        (_LICENSE_TEXT_RULES, 0.99),
        (_URL_RULES, 0.95),
        (_NAME_RULES, 0.9),
        (_IDENTIFIER_RULES, 0.8),
        (_STATEMENT_RULES, 0.7),
        (_MENTION_RULES, 0.6),
    )
    for label, keywords, pattern in entries
)
