"""Signature rules for licences, in order of precedence within each level.

Rules are written against words in lower case joined by single spaces, all other
signs being separators: "Apache License, Version 2.0" reads ``apache license
version 2 0``.  A line in brackets is the keyword that a text must contain before
the rules below it are tried.  Each rule is a level, a label and a regular
expression over whole words, in which ``...`` stands for up to four words.

Levels: 3, a passage of the licence itself; 2, a statement that places the work
under it; 1, its name alone; 0, a weaker sign of terms of use.
"""

RULES = r"""
[permission is hereby granted]
3 mit permission is hereby granted free of charge to any person obtaining a copy of this software
3 boost permission is hereby granted free of charge to any person or organization obtaining a copy of the software
3 mit-0 permission is hereby granted free of charge to any person ... without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
3 bsl-unicode permission is hereby granted free of charge to any person obtaining a copy of (?:data files|the unicode data files)
3 ntp permission is hereby granted ... to use copy modify and distribute
[permission to use copy modify]
3 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
3 0bsd permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
3 ntp permission to use copy modify and distribute this software and its documentation for any purpose
3 postgresql permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
[redistribution and use]
3 bsd-3-clause redistribution and use in source and binary forms(?: [^ ]+){60,200}? neither the name of
3 bsd-4-clause redistribution and use in source and binary forms(?: [^ ]+){60,200}? all advertising materials mentioning features
3 bsd-2-clause redistribution and use in source and binary forms with or without modification are permitted
[bsd]
2 bsd-3-clause licen[sc]ed under ... (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)
2 bsd-2-clause licen[sc]ed under ... (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)
2 bsd licen[sc]ed under ... bsd(?: style)? licen[sc]e
2 bsd bsd style licen[sc]e that can be found in the licen[sc]e file
1 0bsd (?:0bsd|zero clause bsd|bsd zero clause)
1 bsd-4-clause (?:bsd 4 clause|4 clause bsd|original bsd licen[sc]e)
1 bsd-3-clause (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd licen[sc]e|modified bsd licen[sc]e)
1 bsd-2-clause (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd licen[sc]e|freebsd licen[sc]e)
1 bsd bsd licen[sc]e
[mit]
2 mit (?:licen[sc]ed|released|distributed|available|published|provided) under ... mit(?: x11| expat)? licen[sc]e
2 mit opensource org licenses mit
2 mit-0 (?:licen[sc]ed|released) under ... mit no attribution
2 mit use of this source code is governed by ... mit
1 mit-0 mit no attribution
1 mit mit(?: x11| expat)? licen[sc]e
1 mit licen[sc]e mit
[apache]
3 apache-2.0 licen[sc]ed under the apache licen[sc]e version 2 0 the license you may not use this file except in compliance with the license
2 apache-2.0 (?:licen[sc]ed|released|distributed|available|published) under ... apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?
2 apache-2.0 apache org licenses license 2 0
2 apache-1.1 apache(?: software)? licen[sc]e(?: version)? 1 1
2 apache-1.0 apache(?: software)? licen[sc]e(?: version)? 1 0
2 apache (?:licen[sc]ed|released|distributed|available) under ... apache(?: software)? licen[sc]e
1 apache-2.0 apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2 0
1 apache apache(?: software)? licen[sc]e
[general public licen]
3 gpl-3.0-or-later you can redistribute it and or modify it under the terms of the gnu general public license ... version 3 ... or ... any later version
3 gpl-2.0-or-later you can redistribute it and or modify it under the terms of the gnu general public license ... version 2 ... or ... any later version
3 gpl you can redistribute it and or modify it under the terms of the gnu general public license
3 lgpl you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
3 agpl you can redistribute it and or modify it under the terms of the gnu affero general public license
3 gpl you should have received a copy of the gnu general public license
3 lgpl you should have received a copy of the gnu (?:lesser|library) general public license
3 agpl you should have received a copy of the gnu affero general public license
3 gpl-3.0 gnu general public license version 3 29 june 2007
3 gpl-2.0 gnu general public license version 2 june 1991
3 gpl the gnu general public license is a free copyleft license
2 agpl-3.0 (?:licen[sc]ed|released|distributed|available) under ... affero general public licen[sc]e ... (?:version |v)3(?: 0)?
2 lgpl-3.0 (?:licen[sc]ed|released|distributed|available) under ... lesser general public licen[sc]e ... (?:version |v)3(?: 0)?
2 lgpl-2.1 (?:licen[sc]ed|released|distributed|available) under ... lesser general public licen[sc]e ... (?:version |v)2 1
2 gpl-3.0 (?:licen[sc]ed|released|distributed|available) under ... general public licen[sc]e(?: version| v)? ?3(?: 0)?
2 gpl-2.0 (?:licen[sc]ed|released|distributed|available) under ... general public licen[sc]e(?: version| v)? ?2(?: 0)?
2 gpl-1.0 (?:licen[sc]ed|released|distributed|available) under ... general public licen[sc]e(?: version| v)? ?1(?: 0)?
2 gpl (?:licen[sc]ed|released|distributed|available) under ... gnu general public licen[sc]e
1 agpl-3.0 affero general public licen[sc]e(?: version| v)? ?3(?: 0)?
1 agpl affero general public licen[sc]e
1 lgpl-3.0 lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?
1 lgpl-2.1 lesser general public licen[sc]e(?: version| v)? ?2 1
1 lgpl-2.0 library general public licen[sc]e(?: version| v)? ?2(?: 0)?
1 lgpl (?:lesser|library) general public licen[sc]e
1 gpl-3.0 general public licen[sc]e(?: version| v)? ?3(?: 0)?
1 gpl-2.0 general public licen[sc]e(?: version| v)? ?2(?: 0)?
1 gpl (?:gnu )?general public licen[sc]e
[gpl]
2 agpl (?:licen[sc]ed|released|distributed|available) under ... agpl ?(?:v ?)?3?
2 lgpl (?:licen[sc]ed|released|distributed|available) under ... lgpl
2 gpl-3.0 (?:licen[sc]ed|released|distributed|available) under ... gpl ?(?:v|version )?3(?: 0)?
2 gpl-2.0 (?:licen[sc]ed|released|distributed|available) under ... gpl ?(?:v|version )?2(?: 0)?
2 gpl (?:licen[sc]ed|released|distributed|available) under ... gpl
1 agpl-3.0 (?:gnu )?agpl ?(?:v|version )?3(?: 0)?
1 lgpl-3.0 (?:gnu )?lgpl ?(?:v|version )?3(?: 0)?
1 lgpl-2.1 (?:gnu )?lgpl ?(?:v|version )?2 1
1 gpl-3.0 (?:gnu )?gpl ?(?:v|version )?3(?: 0)?
1 gpl-2.0 (?:gnu )?gpl ?(?:v|version )?2(?: 0)?
1 gpl gnu gpl
[gnu org]
2 gpl gnu org licenses gpl(?: 3 0| 2 0)?
2 lgpl gnu org licenses lgpl(?: 3 0| 2 1)?
2 agpl gnu org licenses agpl(?: 3 0)?
2 gfdl gnu org licenses fdl(?: 1 3)?
[free documentation licen]
3 gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
1 gfdl-1.3 free documentation licen[sc]e version 1 3
1 gfdl (?:gnu )?free documentation licen[sc]e
[creative commons]
2 cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
2 cc-by-nc-sa creative commons attribution non ?commercial share ?alike
2 cc-by-nc creative commons attribution non ?commercial
2 cc-by-nd creative commons attribution no ?deriv(?:ative)?s?(?: works)?
2 cc-by-sa creative commons attribution share ?alike
2 cc-by creative commons attribution
2 cc0 creative commons (?:zero|0|cc0)
1 creative-commons creative commons(?: public)? licen[sc]e
0 creative-commons creative commons
[creativecommons org]
2 cc-by-nc-nd creativecommons org licenses by nc nd
2 cc-by-nc-sa creativecommons org licenses by nc sa
2 cc-by-nc creativecommons org licenses by nc
2 cc-by-nd creativecommons org licenses by nd
2 cc-by-sa creativecommons org licenses by sa
2 cc-by creativecommons org licenses by
2 cc0 creativecommons org publicdomain zero
2 public-domain creativecommons org publicdomain mark
[cc by]
2 cc-by-nc-nd (?:licen[sc]ed|released|available|published) under ... cc by nc nd(?: [1-4] 0)?
2 cc-by-nc-sa (?:licen[sc]ed|released|available|published) under ... cc by nc sa(?: [1-4] 0)?
2 cc-by-nc (?:licen[sc]ed|released|available|published) under ... cc by nc(?: [1-4] 0)?
2 cc-by-nd (?:licen[sc]ed|released|available|published) under ... cc by nd(?: [1-4] 0)?
2 cc-by-sa (?:licen[sc]ed|released|available|published) under ... cc by sa(?: [1-4] 0)?
2 cc-by (?:licen[sc]ed|released|available|published) under ... cc by(?: [1-4] 0)?
1 cc-by-nc-nd cc by nc nd(?: [1-4] 0)?
1 cc-by-nc-sa cc by nc sa(?: [1-4] 0)?
1 cc-by-nc cc by nc(?: [1-4] 0)?
1 cc-by-nd cc by nd(?: [1-4] 0)?
1 cc-by-sa cc by sa(?: [1-4] 0)?
1 cc-by cc by(?: [1-4] 0)?
[cc0]
1 cc0 cc0(?: 1 0)?(?: universal)?
[public domain]
3 unlicense this is free and unencumbered software released into the public domain
2 public-domain (?:released|placed|dedicated|donated) ... (?:to|into|in) the public domain
2 public-domain dedicate ... to the public domain
1 public-domain (?:is|are) in the public domain
1 public-domain public domain (?:dedication|mark|work)
0 public-domain public domain
[unlicense]
1 unlicense the unlicense
2 unlicense unlicense org
[mozilla public]
3 mpl-2.0 this source code form is subject to the terms of the mozilla public license v 2 0
3 mpl-1.1 the contents of this file are subject to the mozilla public license version 1 1
2 mpl-2.0 (?:licen[sc]ed|released|distributed|available) under ... mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
1 mpl-2.0 mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
1 mpl-1.1 mozilla public licen[sc]e(?: version| v)? ?1 1
1 mpl mozilla public licen[sc]e
[mozilla org]
2 mpl-2.0 mozilla org mpl 2 0
[mpl]
1 mpl-2.0 mpl(?: version| v)? ?2 0
[eclipse]
3 epl this program and the accompanying materials are made available under the terms of the eclipse public license
1 epl-2.0 eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?
1 epl-1.0 eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?
1 epl eclipse public licen[sc]e
1 edl-1.0 eclipse distribution licen[sc]e
2 epl eclipse org legal epl
[common development and distribution]
3 cddl the contents of this file are subject to the terms of the common development and distribution license
1 cddl-1.1 common development and distribution licen[sc]e(?: version| v)? ?1 1
1 cddl common development and distribution licen[sc]e
[common public]
1 cpl-1.0 common public licen[sc]e(?: version| v)? ?1(?: 0)?
1 cpal-1.0 common public attribution licen[sc]e
[artistic licen]
2 artistic (?:licen[sc]ed|released|distributed|available) under ... artistic licen[sc]e
1 artistic-2.0 artistic licen[sc]e(?: version| v)? ?2(?: 0)?
1 artistic artistic licen[sc]e
[same terms as perl]
2 perl (?:under|on) the same terms as perl
[isc]
2 isc (?:licen[sc]ed|released|distributed|available) under ... isc licen[sc]e
1 isc isc licen[sc]e
[provided as is without any express]
3 zlib this software is provided as is without any express or implied warranty
[zlib]
1 zlib zlib(?: libpng)? licen[sc]e
[libpng]
1 libpng libpng licen[sc]e
[boost software]
2 boost distributed under the boost software licen[sc]e
1 boost boost software licen[sc]e(?: version)?(?: 1 0)?
[do what the]
3 wtfpl you just do what the [^ ]+ you want to
1 wtfpl do what the [^ ]+ you want to public licen[sc]e
[wtfpl]
1 wtfpl wtfpl
[beer ?ware]
3 beerware as long as you retain this notice you can do whatever you want with this stuff
1 beerware beer ?ware licen[sc]e
[python software foundation]
2 psf-2.0 (?:licen[sc]ed|released|distributed|available) under ... python software foundation licen[sc]e
1 psf-2.0 python software foundation licen[sc]e
[postgresql]
1 postgresql postgresql licen[sc]e
[openssl]
3 openssl this product includes software developed by the openssl project
1 openssl openssl licen[sc]e
[php]
1 php php licen[sc]e(?: version| v)?(?: 3 01| 3 0)?
[ruby]
1 ruby ruby(?: s)? licen[sc]e
[open font]
3 ofl this font software is licensed under the sil open font license
1 ofl-1.1 (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?
[open data]
1 odbl open database licen[sc]e
1 odc-by open data commons attribution
1 pddl open data commons public domain
1 odc open data commons
[opendatacommons org]
2 odbl opendatacommons org licenses odbl
2 odc-by opendatacommons org licenses by
2 pddl opendatacommons org licenses pddl
[community data licen]
1 cdla-permissive community data licen[sc]e agreement permissive
1 cdla-sharing community data licen[sc]e agreement sharing
[european union public]
1 eupl-1.2 european union public licen[sc]e(?: version| v)? ?1 2
1 eupl european union public licen[sc]e
[cecill]
1 cecill-b cecill b
1 cecill-c cecill c
1 cecill cecill(?: licen[sc]e)?
[mulan]
1 mulanpsl-2.0 mulan (?:psl|permissive software licen[sc]e)(?: v)?2?
[microsoft]
1 ms-pl microsoft public licen[sc]e
1 ms-rl microsoft reciprocal licen[sc]e
0 proprietary microsoft software licen[sc]e terms
[ibm public]
1 ipl-1.0 ibm public licen[sc]e
[apple public]
1 apsl-2.0 apple public source licen[sc]e
[q public]
1 qpl-1.0 q public licen[sc]e
[academic free]
1 afl-3.0 academic free licen[sc]e(?: version| v)?(?: ?3 0)?
[open software licen]
1 osl-3.0 open software licen[sc]e(?: version| v)?(?: ?3 0)?
[latex project]
3 lppl this work may be distributed and or modified under the conditions of the latex project public license
1 lppl latex project public licen[sc]e
[university of illinois]
1 ncsa university of illinois(?: ncsa)? open source licen[sc]e
[educational community]
1 ecl-2.0 educational community licen[sc]e
[w3c]
1 w3c w3c(?: r)? (?:software|document)(?: notice and)?(?: document)? licen[sc]e
[x11]
1 x11 x11 licen[sc]e
[vim licen]
1 vim vim licen[sc]e
[sleepycat]
1 sleepycat sleepycat licen[sc]e
[used for good not evil]
3 json the software shall be used for good not evil
[server side public]
1 sspl-1.0 server side public licen[sc]e
[elastic licen]
1 elastic-2.0 elastic licen[sc]e(?: 2 0)?
[business source]
1 busl-1.1 business source licen[sc]e(?: 1 1)?
[commons clause]
1 commons-clause commons clause(?: licen[sc]e)?
[polyform]
1 polyform-noncommercial polyform non ?commercial
1 polyform polyform [^ ]+ licen[sc]e
[rail]
1 openrail (?:creativeml |bigscience )?open ?rail(?: m| s| d)?
1 rail responsible ai licen[sc]e
[free art]
1 lal free art licen[sc]e
[open government]
2 ogl (?:contains|licen[sc]ed under) ... open government licen[sc]e
1 ogl-3.0 open government licen[sc]e(?: version| v)? ?3(?: 0)?
1 ogl open government licen[sc]e
[etalab]
1 etalab-2.0 (?:licence ouverte )?etalab(?: 2 0)?
[datenlizenz]
1 dl-de-by datenlizenz deutschland namensnennung
1 dl-de-zero datenlizenz deutschland zero
[open game]
1 open-game open game licen[sc]e
[crown copyright]
1 crown-copyright crown copyright
[rights reserved]
2 some-rights-reserved some rights reserved
1 no-rights-reserved no rights reserved
1 reserved all rights (?:are )?reserved
[derechos reservados]
1 reserved todos los derechos reservados
[droits]
1 reserved tous droits r(?:e|é)serv(?:e|é)s
[rechte vorbehalten]
1 reserved alle rechte vorbehalten
[may not be reproduced]
2 reserved no part of this ... may be reproduced
2 reserved may not be reproduced ... without ... permission
[no part of]
2 reserved no part of this (?:book|publication|work|document|website) may be
[proprietary]
2 proprietary (?:confidential and proprietary|proprietary and confidential)
1 proprietary proprietary (?:software|licen[sc]e|information)
[end user licen]
1 eula end user licen[sc]e agreement
[non ?commercial]
1 non-commercial (?:for|only for) non ?commercial (?:use|purposes)(?: only)?
0 non-commercial non ?commercial (?:use|purposes)
[personal use]
1 personal-use (?:for|free for) personal use only
[editorial use]
1 editorial-use (?:for )?editorial use only
[royalty free]
0 royalty-free royalty free(?: licen[sc]e)?
[freeware]
0 freeware freeware
[shareware]
0 shareware shareware
[with permission]
0 with-permission (?:used|reprinted|reproduced|republished) with permission
[copyright]
1 copyright copyright(?: c| ©)? (?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])?
0 copyright copyright (?:holder|notice|owner|protected)
"""

#: Identifiers that may follow "SPDX-License-Identifier:"; each one is a rule of level 2.
SPDX_IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause
BSL-1.0 BUSL-1.1 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CECILL-2.1 ECL-2.0
EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3-only GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MulanPSL-2.0 NCSA ODbL-1.0
OFL-1.1 OSL-3.0 PostgreSQL PSF-2.0 Unlicense UPL-1.0 WTFPL X11 Zlib
"""
