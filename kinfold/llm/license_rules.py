"""License detection rules based on license names, SPDX identifiers, URLs and boilerplate notices.

Patterns match whole words in text normalized to lowercase words separated by single spaces, so ``GPL-2.0``
becomes ``gpl 2 0``. Each line holds a label, a keyword that every match contains, and the pattern.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. ``priority`` (up to 100) indicates confidence and resolves overlapping matches."""

    label: str
    keyword: str
    pattern: str
    priority: int


def _parse_rules(priority: int, lines: str) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(*line.split(maxsplit=2), priority)
        for line in lines.strip().splitlines()
    )


BASE_PHRASES = """
    mit                 mit             under the mit license
    apache-2            apache          apache license version 2
    cc-by-nc            nc              cc by nc
"""

SPDX_IDENTIFIERS = """
    0bsd                spdx            spdx license identifier 0bsd
    afl                 spdx            spdx license identifier afl [123] [012]
    agpl-3              spdx            spdx license identifier agpl 3 0
    apache-1.1          spdx            spdx license identifier apache 1 1
    apache-2            spdx            spdx license identifier apache 2 0
    artistic-1          spdx            spdx license identifier artistic 1 0
    artistic-2          spdx            spdx license identifier artistic 2 0
    blue-oak            spdx            spdx license identifier blueoak 1 0 0
    boost               spdx            spdx license identifier bsl 1 0
    bsd-2-clause        spdx            spdx license identifier bsd 2 clause
    bsd-3-clause        spdx            spdx license identifier bsd 3 clause
    bsd-4-clause        spdx            spdx license identifier bsd 4 clause
    busl                spdx            spdx license identifier busl 1 1
    cc0                 spdx            spdx license identifier cc0 1 0
    cddl                spdx            spdx license identifier cddl 1 [01]
    curl                spdx            spdx license identifier curl
    epl-1               spdx            spdx license identifier epl 1 0
    epl-2               spdx            spdx license identifier epl 2 0
    eupl                spdx            spdx license identifier eupl 1 [012]
    gpl-1               spdx            spdx license identifier gpl 1 0
    gpl-2               spdx            spdx license identifier gpl 2 0
    gpl-3               spdx            spdx license identifier gpl 3 0
    isc                 spdx            spdx license identifier isc
    lgpl-2              spdx            spdx license identifier lgpl 2 0
    lgpl-2.1            spdx            spdx license identifier lgpl 2 1
    lgpl-3              spdx            spdx license identifier lgpl 3 0
    mit                 spdx            spdx license identifier mit
    mit-0               spdx            spdx license identifier mit 0
    mpl-1.1             spdx            spdx license identifier mpl 1 1
    mpl-2               spdx            spdx license identifier mpl 2 0
    ms-pl               spdx            spdx license identifier ms pl
    ms-rl               spdx            spdx license identifier ms rl
    ncsa                spdx            spdx license identifier ncsa
    postgresql          spdx            spdx license identifier postgresql
    python              spdx            spdx license identifier (?:python|psf) 2 0
    unlicense           spdx            spdx license identifier unlicense
    upl                 spdx            spdx license identifier upl 1 0
    x11                 spdx            spdx license identifier x11
    zlib                spdx            spdx license identifier zlib
"""

LICENSE_URLS = """
    agpl-3              gnu             gnu org licenses agpl(?: 3 0)?
    apache-2            apache          apache org licenses license 2 0
    boost               boost           boost org license 1 0 txt
    bsd-2-clause        opensource      opensource org licenses? bsd 2 clause
    bsd-3-clause        opensource      opensource org licenses? bsd 3 clause
    cc-by               creativecommons creativecommons org licenses by
    cc-by-nc            creativecommons creativecommons org licenses by nc
    cc-by-nc-nd         creativecommons creativecommons org licenses by (?:nc nd|nd nc)
    cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa
    cc-by-nd            creativecommons creativecommons org licenses by nd
    cc-by-sa            creativecommons creativecommons org licenses by sa
    cc0                 creativecommons creativecommons org publicdomain zero
    epl-1               eclipse         eclipse org legal epl v10
    epl-2               eclipse         eclipse org legal epl (?:2 0|v20)
    gfdl                gnu             gnu org (?:licenses|copyleft) fdl
    gpl                 gnu             gnu org (?:licenses|copyleft) gpl
    gpl-2               gnu             gnu org licenses (?:old licenses )?gpl 2 0
    gpl-3               gnu             gnu org licenses gpl 3 0
    lgpl                gnu             gnu org (?:licenses|copyleft) (?:lgpl|lesser)
    lgpl-2.1            gnu             gnu org licenses (?:old licenses )?lgpl 2 1
    lgpl-3              gnu             gnu org licenses lgpl 3 0
    mit                 opensource      opensource org licenses? mit
    mpl-2               mozilla         mozilla org (?:en us )?mpl 2 0
    odbl                opendatacommons opendatacommons org licenses odbl
    odc-by              opendatacommons opendatacommons org licenses by
    ofl                 sil             scripts sil org ofl
    pddl                opendatacommons opendatacommons org licenses pddl
    public-domain       creativecommons creativecommons org publicdomain mark
    unlicense           unlicense       unlicense org
    wtfpl               wtfpl           wtfpl net
"""

LICENSE_NOTICES = """
    agpl-3              affero          affero general public license as published by (?:[^ ]+ ){4,5}version 3
    apache-2            asf             licensed to the apache software foundation asf under one or more
    beerware            beer            you can buy me a beer in return
    boost               organization    free of charge to any person or organization obtaining a copy
    bsd                 redistribution  redistribution and use in source and binary forms
    bsd-3-clause        endorse         neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote
    bsd-4-clause        advertising     all advertising materials mentioning features or use of this software
    cc0                 waived          has waived all copyright and related or neighbou?ring rights
    gfdl                invariant       with no invariant sections no front cover texts
    gpl-2               gnu             gnu general public license as published by (?:[^ ]+ ){4,5}version 2
    gpl-3               gnu             gnu general public license as published by (?:[^ ]+ ){4,5}version 3
    isc                 fee             distribute this software for any purpose with or without fee is hereby granted
    json                evil            the software shall be used for good not evil
    lgpl-2              library         library general public license as published by (?:[^ ]+ ){4,5}version 2
    lgpl-2.1            lesser          lesser general public license as published by (?:[^ ]+ ){4,5}version 2 1
    lgpl-3              lesser          lesser general public license as published by (?:[^ ]+ ){4,5}version 3
    mit                 hereby          permission is hereby granted free of charge to any person obtaining a copy
    mpl-2               mpl             if a copy of the mpl was not distributed with this file
    postgresql          fee             for any purpose without fee and without a written agreement
    proprietary         reproduced      no part of this [^ ]+ may be reproduced
    proprietary         prohibited      unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){1,8}prohibited
    unlicense           unencumbered    free and unencumbered software released into the public domain
    zlib                misrepresented  the origin of this software must not be misrepresented
"""

VERSIONED_NAMES = """
    agpl-3              affero          (?:gnu )?affero general public licen[cs]e (?:version |v ?)?3
    agpl-3              agpl            (?:gnu )?agpl (?:version |v ?)?3
    agpl-3              agplv3          agplv3
    apache-1.1          apache          apache (?:software )?licen[cs]e (?:version |v ?)?1 1
    apache-2            apache          apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
    apache-2            apache          apache v?2(?: 0)? licen[cs]ed?
    artistic-2          artistic        artistic licen[cs]e (?:version |v ?)?2
    bsd-2-clause        bsd             (?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)(?: licen[cs]e)?
    bsd-3-clause        bsd             (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?
    bsd-3-clause        bsd             (?:new|modified|revised) bsd licen[cs]e
    bsd-4-clause        bsd             (?:bsd 4 clause|4 clause bsd)(?: licen[cs]e)?|original bsd licen[cs]e
    cc-by               cc              cc by [1-4] [05]
    cc-by               commons         creative commons attribution
    cc-by-nc            commons         creative commons attribution non ?commercial
    cc-by-nc-nd         nc              cc by nc nd
    cc-by-nc-nd         attribution     (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives?)
    cc-by-nc-sa         nc              cc by nc sa
    cc-by-nc-sa         attribution     (?:creative commons )?attribution non ?commercial share ?alike
    cc-by-nd            cc              cc by nd
    cc-by-nd            attribution     (?:creative commons )?attribution no ?deriv(?:s|atives?)
    cc-by-sa            cc              cc by sa
    cc-by-sa            attribution     (?:creative commons )?attribution share ?alike
    cc0                 cc0             cc0 (?:1 0|licen[cs]e|public domain|universal)|under cc0
    cc0                 commons         creative commons (?:zero|cc0)
    cdla-permissive     permissive      (?:cdla|community data licen[cs]e agreement) permissive
    cdla-sharing        sharing         (?:cdla|community data licen[cs]e agreement) sharing
    cecill-b            cecill          cecill b
    cecill-c            cecill          cecill c
    elastic-2           elastic         elastic licen[cs]e (?:version |v ?)?2
    epl-1               eclipse         eclipse public licen[cs]e (?:version |v ?)?1
    epl-2               eclipse         eclipse public licen[cs]e (?:version |v ?)?2
    gpl-1               gnu             gnu general public licen[cs]e (?:version |v ?)1
    gpl-2               gnu             gnu general public licen[cs]e (?:gpl )?(?:version |v ?)?2
    gpl-2               gnu             version 2 of the gnu general public licen[cs]e
    gpl-2               gpl             (?:gnu )?gpl (?:version |v ?)?2
    gpl-2               gplv2           gplv2
    gpl-3               gnu             gnu general public licen[cs]e (?:gpl )?(?:version |v ?)?3
    gpl-3               gnu             version 3 of the gnu general public licen[cs]e
    gpl-3               gpl             (?:gnu )?gpl (?:version |v ?)?3
    gpl-3               gplv3           gplv3
    lgpl-2              library         (?:gnu )?library general public licen[cs]e (?:version |v ?)?2
    lgpl-2.1            lesser          (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1
    lgpl-2.1            lgpl            (?:gnu )?lgpl (?:version |v ?)?2 1
    lgpl-2.1            lgplv2          lgplv2 1
    lgpl-3              lesser          (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3
    lgpl-3              lgpl            (?:gnu )?lgpl (?:version |v ?)?3
    lgpl-3              lgplv3          lgplv3
    mit-0               mit             mit (?:no attribution|0 licen[cs]e)
    mpl-1.1             mozilla         mozilla public licen[cs]e (?:version |v ?)?1 1
    mpl-1.1             mpl             mpl (?:version |v ?)?1 1
    mpl-2               mozilla         mozilla public licen[cs]e (?:version |v ?)?2
    mpl-2               mpl             mpl (?:version |v ?)?2
"""

NAMES = """
    0bsd                bsd             (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?
    afl                 academic        academic free licen[cs]e
    agpl                affero          (?:gnu )?affero (?:general public licen[cs]e|gpl)
    agpl                agpl            (?:gnu |under (?:the )?)agpl
    apache              apache          apache (?:software )?licen[cs]ed?
    apsl                apple           apple public source licen[cs]e
    artistic            artistic        (?:perl|under the(?: terms of the)?) artistic licen[cs]e
    beerware            beerware        beerware licen[cs]e
    blue-oak            oak             blue oak model licen[cs]e
    boost               boost           boost software licen[cs]e
    bsd                 bsd             bsd (?:style |like )?licen[cs]ed?
    busl                business        business source licen[cs]e
    cddl                distribution    common development and distribution licen[cs]e
    cecill              cecill          cecill (?:free software )?licen[cs]e|licence cecill
    cern-ohl            cern            cern (?:open hardware licen[cs]e|ohl)
    classpath-exception classpath       classpath exception
    commons-clause      commons         commons clause
    cpal                attribution     common public attribution licen[cs]e
    cpl                 common          common public licen[cs]e
    cpol                project         code project open licen[cs]e
    creative-commons    commons         creative commons licen[cs]ed?
    dl-de               datenlizenz     datenlizenz deutschland
    ecl                 educational     educational community licen[cs]e
    edl                 eclipse         eclipse distribution licen[cs]e
    epl                 eclipse         eclipse public licen[cs]e
    erlang              erlang          erlang public licen[cs]e
    etalab              ouverte         licence ouverte
    eupl                european        european union public licen[cs]e
    eupl                eupl            eupl (?:version |v ?)?1 [012]|under the eupl
    free-art            art             free art licen[cs]e|licence art libre
    freetype            freetype        freetype (?:project )?licen[cs]e
    fsl                 functional      functional source licen[cs]e
    gcc-exception       gcc             gcc runtime library exception
    gfdl                gnu             gnu (?:free documentation licen[cs]e|fdl)
    gpl                 gnu             gnu (?:(?:general )?public licen[cs]e|gpl)
    gpl                 gpl             under (?:the )?gpl|gpl licen[cs]ed?
    gpl                 gnu             licence publique générale gnu|licencia pública general (?:de )?gnu
    hippocratic         hippocratic     hippocratic licen[cs]e
    ibm-pl              ibm             ibm public licen[cs]e
    imagemagick         imagemagick     imagemagick licen[cs]e
    isc                 isc             isc licen[cs]ed?
    lgpl                gnu             gnu (?:(?:lesser|library) (?:general public licen[cs]e|gpl)|lgpl)
    lgpl                lgpl            under (?:the )?lgpl|lgpl licen[cs]ed?
    llvm-exception      llvm            with llvm exceptions?
    lppl                latex           latex project public licen[cs]e
    mit                 mit             mit (?:style |expat )?licen[cs]ed?
    mit                 mit             (?:licen[cs]ed|released|distributed) under (?:the )?mit
    mit                 expat           expat licen[cs]e
    mpl                 mozilla         mozilla public licen[cs]e
    ms-pl               microsoft       microsoft public licen[cs]e
    ms-rl               microsoft       microsoft reciprocal licen[cs]e
    mulan-psl           mulan           mulan (?:permissive software licen[cs]e|psl)
    nasa                nasa            nasa open source agreement
    ncsa                ncsa            ncsa open source licen[cs]e
    npl                 netscape        netscape public licen[cs]e
    odbl                database        open database licen[cs]e
    odc-by              commons         open data commons attribution licen[cs]e
    ofl                 font            (?:sil )?open font licen[cs]e
    ogl                 government      open government licen[cs]e
    open-game           game            open game licen[cs]e
    open-publication    publication     open publication licen[cs]e
    openldap            openldap        openldap public licen[cs]e
    openrail            openrail        (?:creativeml|bigscience|bigcode) openrail|openrail (?:m )?licen[cs]e
    openssl             openssl         openssl licen[cs]e
    osl                 software        open software licen[cs]e
    pddl                dedication      public domain dedication and licen[cs]e
    php                 php             the php licen[cs]e
    polyform            polyform        polyform (?:noncommercial|shield|strict|small business|perimeter|free trial)
    postgresql          postgresql      postgresql licen[cs]e
    public-domain       domain          (?:released|placed|dedicated) (?:in|into|to) the public domain
    public-domain       domain          this (?:work|file|code|software|image|text) is in the public domain
    python              python          python software foundation licen[cs]e
    qpl                 q               q public licen[cs]e
    rpl                 reciprocal      reciprocal public licen[cs]e
    ruby                ruby            (?:the )?ruby (?:s )?licen[cs]e
    sleepycat           sleepycat       sleepycat (?:public )?licen[cs]e
    sspl                server          server side public licen[cs]e
    unicode             unicode         unicode (?:inc )?licen[cs]e
    unlicense           unlicense       the unlicense
    upl                 permissive      universal permissive licen[cs]e
    vim                 vim             vim licen[cs]e
    w3c                 w3c             w3c (?:software (?:and document )?(?:notice and )?|document )licen[cs]e
    wtfpl               wtfpl           wtfpl
    x11                 x11             (?:mit )?x11 licen[cs]e
    zlib                zlib            zlib (?:libpng )?licen[cs]e
    zpl                 zope            zope public licen[cs]e
"""

RIGHTS_RESERVED_PHRASES = """
    all-rights-reserved reserved        all rights reserved
    all-rights-reserved vorbehalten     alle rechte vorbehalten
    all-rights-reserved réservés        tous droits réservés
    all-rights-reserved reservados      todos (?:los derechos|os direitos) reservados
    all-rights-reserved riservati       tutti i diritti (?:sono )?riservati
    all-rights-reserved voorbehouden    alle rechten voorbehouden
    no-text-mining      mining          rights (?:[^ ]+ ){0,6}for text and data mining
    non-commercial      commercial      for (?:personal (?:and )?)?non commercial (?:use|purposes) only
    non-commercial      commercial      not for commercial use
    proprietary         proprietary     proprietary and confidential|confidential and proprietary
"""

BASE_RULES = _parse_rules(80, BASE_PHRASES)
RULES = (
    *_parse_rules(100, SPDX_IDENTIFIERS),
    *_parse_rules(95, LICENSE_URLS),
    *_parse_rules(90, LICENSE_NOTICES),
    *BASE_RULES,
    *_parse_rules(80, VERSIONED_NAMES),
    *_parse_rules(60, NAMES),
    *_parse_rules(40, RIGHTS_RESERVED_PHRASES),
)
