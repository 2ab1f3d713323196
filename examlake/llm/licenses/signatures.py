r"""License signature rules, grouped by kind in descending priority. Each line has a label and a regular expression.

Rules match normalized text: lower-case words separated by single spaces, with no punctuation, so "Version 2.0"
becomes "version 2 0". Only whole words match. ``\w+`` matches any word, and "license" also matches "licence". Labels
are lower-case SPDX identifiers where available. The phrases come from the license texts and their standard notices.
"""

# Machine-readable SPDX tags.
TAGS = r"""
0bsd                spdx license identifier 0bsd
afl-3.0             spdx license identifier afl 3 0
agpl-3.0            spdx license identifier agpl 3 0(?: only| or later)?
apache-2.0          spdx license identifier apache 2 0
artistic-2.0        spdx license identifier artistic 2 0
bsd-2-clause        spdx license identifier bsd 2 clause
bsd-3-clause        spdx license identifier bsd 3 clause
bsd-4-clause        spdx license identifier bsd 4 clause
bsl-1.0             spdx license identifier bsl 1 0
busl-1.1            spdx license identifier busl 1 1
cc-by-4.0           spdx license identifier cc by 4 0
cc-by-sa-4.0        spdx license identifier cc by sa 4 0
cc0-1.0             spdx license identifier cc0 1 0
cddl-1.0            spdx license identifier cddl 1 0
epl-1.0             spdx license identifier epl 1 0
epl-2.0             spdx license identifier epl 2 0
eupl-1.2            spdx license identifier eupl 1 2
gpl-2.0             spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0             spdx license identifier gpl 3 0(?: only| or later)?
isc                 spdx license identifier isc
lgpl-2.1            spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0            spdx license identifier lgpl 3 0(?: only| or later)?
mit                 spdx license identifier mit
mit-0               spdx license identifier mit 0
mpl-2.0             spdx license identifier mpl 2 0
ofl-1.1             spdx license identifier ofl 1 1
unlicense           spdx license identifier unlicense
zlib                spdx license identifier zlib
"""

# Phrases specific to the text of one license or license family.
TEXTS = r"""
0bsd                for any purpose with or without fee is hereby granted the software is provided
afl                 this academic free license the license applies to any original work of authorship
agpl-3.0            gnu affero general public license is a free copyleft license
agpl-3.0            remote network interaction use with the gnu general public license
apache-1.1          the end user documentation included with the redistribution if any must include
apache-2.0          terms and conditions for use reproduction and distribution
apache-2.0          how to apply the apache license to your work
artistic-1.0        maintains some semblance of artistic control over the development of the package
artistic-2.0        establishes the terms under which a given free software package may be copied
beerware            you think this stuff is worth it you can buy me a beer in return
blueoak-1.0.0       gives everyone as much permission to work with this software as possible
bsd                 redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause        other materials provided with the distribution this software is provided
bsd-3-clause        neither the name of(?: \w+){1,10} nor the names of its contributors may be used to endorse
bsd-4-clause        all advertising materials mentioning features or use of this software must display
bsl-1.0             to any person or organization obtaining a copy of the software and accompanying documentation
busl-1.1            make non production use of the licensed work
cc0-1.0             affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cecill              governed by the cecill(?: b| c)? license under french law
epl-1.0             the accompanying program is provided under the terms of this eclipse public license
fsfap               are permitted in any medium without royalty provided the copyright notice and this notice
gfdl                make a manual textbook or other(?: functional and useful| written) document free
gpl-2.0             the gnu general public license is intended to guarantee your freedom to share and change free
gpl-3.0             the gnu general public license is a free copyleft license
gpl-3.0             use with the gnu affero general public license
hpnd                permission to use copy modify and distribute this software and its documentation for any purpose
isc                 with or without fee is hereby granted provided that the above copyright notice
json                the software shall be used for good not evil
lgpl-2.1            lesser general public license applies to some specially designated software packages
lgpl-3.0            incorporates the terms and conditions of version 3 of the gnu general public license
mit                 permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 shall be included in all copies or substantial portions of the software
mpl-2.0             this source code form is incompatible with secondary licenses
ms-pl               this license governs use of the accompanying software if you use the software you accept
ncsa                to deal with the software without restriction
ofl-1.1             to any person obtaining a copy of the font software
openssl             this product includes software developed by the openssl project
osl                 this open software license the license applies to any original work of authorship
php                 this product includes php(?: software)? freely available from
postgresql          for any purpose without fee and without a written agreement is hereby granted
python-2.0          this license agreement is between the python software foundation
sspl-1.0            make the functionality of the program or a modified version available to third parties as a service
unlicense           free and unencumbered software released into the public domain
upl-1.0             and any and all patent rights owned or freely licensable by each licensor
zlib                the origin of this software must not be misrepresented
zlib                altered source versions must be plainly marked as such
"""

# Notices that declare a license, reserve rights or dedicate a work to the public domain.
NOTICES = r"""
agpl-3.0            under(?: the terms of)?(?: the)? gnu affero general public license(?: \w+){0,9}? version 3
all-rights-reserved all rights reserved
all-rights-reserved alle rechte vorbehalten
all-rights-reserved alle rechten voorbehouden
all-rights-reserved todos los derechos reservados
all-rights-reserved todos os direitos reservados
all-rights-reserved tous droits r[éÉe]serv[éÉe]s
all-rights-reserved tutti i diritti(?: sono)? riservati
apache-1.1          under(?: the terms of)?(?: the)? apache(?: software)? license(?: version)? v?1 1
apache-2.0          under(?: the terms of)?(?: the)? apache(?: software)? license(?: version)? v?2(?: 0)?
apache-2.0          licensed to the apache software foundation asf under one or more contributor
artistic-1.0        under the same terms as perl itself
bsd                 governed by a bsd style license
bsl-1.0             under the boost software license version 1 0
cc0-1.0             has waived all copyright and related or neighbou?ring rights
cddl-1.0            subject to the terms of the common development and distribution license
epl-1.0             under the terms of the eclipse public license(?: version| v)? v?1 0
epl-2.0             under the terms of the eclipse public license(?: version| v)? v?2 0
eupl-1.1            licensed under the eupl(?: version| v)? v?1 1
eupl-1.2            licensed under the eupl(?: version| v)? v?1 2
gfdl                permission is granted to copy distribute and or modify this document under the terms of
gpl-1.0             under(?: the terms of)?(?: the)? gnu general public license(?: \w+){0,9}? version 1
gpl-2.0             under(?: the terms of)?(?: the)? gnu general public license(?: \w+){0,9}? version 2
gpl-3.0             under(?: the terms of)?(?: the)? gnu general public license(?: \w+){0,9}? version 3
lgpl-2.0            under(?: the terms of)?(?: the)? gnu library general public license(?: \w+){0,9}? version 2
lgpl-2.1            under(?: the terms of)?(?: the)? gnu lesser general public license(?: \w+){0,9}? version 2 1
lgpl-3.0            under(?: the terms of)?(?: the)? gnu lesser general public license(?: \w+){0,9}? version 3
lppl                under the conditions of the latex project public license
mit                 under(?: the terms of)?(?: the| an)? mit(?: style)? license
mit                 governed by an? mit style license
mit                 (?:licensed|released|distributed) under(?: the)? mit(?: license)?
mpl-1.1             subject to the mozilla public license version 1 1
mpl-2.0             subject to the terms of the mozilla public license v 2 0
no-ai-training      (?:may|must|shall) not be used (?:to train|for training)(?: \w+){0,2}? (?:ai|models?)
no-ai-training      text and data mining(?: \w+){0,4}? (?:prohibited|reserved)
proprietary         proprietary and confidential
proprietary         confidential and proprietary
proprietary         unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: \w+){0,8}? prohibited
proprietary         no part of this \w+ may be reproduced
proprietary         may not be (?:copied|reproduced|published)(?: \w+){0,12}? written (?:permission|consent)
public-domain       (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain       this \w+ is in the public domain
"""

# License URLs.
LINKS = r"""
agpl                gnu org licenses agpl
apache-2.0          apache org licenses license 2 0
apache-2.0          opensource org licenses? apache 2 0
artistic-2.0        perlfoundation org artistic license 2 0
bsd-2-clause        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource org licenses? bsd 3 clause
bsl-1.0             boost org license 1 0
cc-by               creativecommons org licenses by [1-4] [05]
cc-by-nc            creativecommons org licenses by nc [1-4] [05]
cc-by-nc-nd         creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa         creativecommons org licenses by nc sa [1-4] [05]
cc-by-nd            creativecommons org licenses by nd [1-4] [05]
cc-by-sa            creativecommons org licenses by sa [1-4] [05]
cc0-1.0             creativecommons org publicdomain zero 1 0
epl-1.0             eclipse org legal epl v10
epl-2.0             eclipse org legal epl (?:2 0|v20)
gfdl                gnu org (?:licenses|copyleft) fdl
gpl                 gnu org (?:licenses|copyleft) gpl
gpl-2.0             gnu org licenses(?: old licenses)? gpl 2 0
gpl-3.0             gnu org licenses gpl 3 0
isc                 opensource org licenses? isc
lgpl                gnu org licenses(?: old licenses)? lgpl
mit                 opensource org licenses? mit(?: license)?
mit                 mit license org
mpl-2.0             mozilla org(?: en us)? mpl 2 0
odbl-1.0            opendatacommons org licenses odbl
odc-by-1.0          opendatacommons org licenses by
ofl-1.1             scripts sil org ofl
ogl-uk              nationalarchives gov uk doc open government license
pddl-1.0            opendatacommons org licenses pddl
public-domain       creativecommons org publicdomain mark 1 0
unlicense           unlicense org
wtfpl               wtfpl net
"""

# License names with a version.
VERSIONED_NAMES = r"""
afl-3.0             academic free license(?: afl)?(?: version| v)? v?3 0
agpl-3.0            (?:gnu )?affero general public license(?: version)? v?3(?: 0)?
agpl-3.0            agpl v?3(?: 0)?
agpl-3.0            agplv3
apache-1.1          apache(?: software)? license(?: version)? v?1 1
apache-2.0          apache(?: software)? license(?: version)? v?2(?: 0)?
apache-2.0          apache v?2(?: 0)? licensed?
artistic-2.0        artistic license(?: version)? v?2 0
bsd-2-clause        bsd (?:2|two) clause(?: license)?
bsd-2-clause        (?:2 clause|two clause|simplified) bsd(?: license)?
bsd-3-clause        bsd (?:3|three) clause(?: license)?
bsd-3-clause        (?:3 clause|three clause|new|modified|revised) bsd license
bsd-4-clause        (?:4 clause|four clause|original) bsd license
cc-by-2.0           cc by 2 0
cc-by-2.5           cc by 2 5
cc-by-3.0           cc by 3 0
cc-by-3.0           creative commons attribution 3 0
cc-by-4.0           cc by 4 0
cc-by-4.0           creative commons attribution 4 0
cc-by-nc-2.0        cc by nc 2 0
cc-by-nc-3.0        cc by nc 3 0
cc-by-nc-4.0        cc by nc 4 0
cc-by-nc-4.0        creative commons attribution (?:noncommercial|non commercial) 4 0
cc-by-nc-nd-3.0     cc by nc nd 3 0
cc-by-nc-nd-4.0     cc by nc nd 4 0
cc-by-nc-sa-3.0     cc by nc sa 3 0
cc-by-nc-sa-4.0     cc by nc sa 4 0
cc-by-nd-3.0        cc by nd 3 0
cc-by-nd-4.0        cc by nd 4 0
cc-by-sa-2.0        cc by sa 2 0
cc-by-sa-3.0        cc by sa 3 0
cc-by-sa-3.0        creative commons attribution (?:sharealike|share alike) 3 0
cc-by-sa-4.0        cc by sa 4 0
cc-by-sa-4.0        creative commons attribution (?:sharealike|share alike) 4 0
elastic-2.0         elastic license(?: version)? v?2(?: 0)?
epl-1.0             eclipse public license(?: version| v)? v?1 0
epl-2.0             eclipse public license(?: version| v)? v?2 0
gfdl-1.2            gnu free documentation license(?: version)? v?1 2
gfdl-1.3            gnu free documentation license(?: version)? v?1 3
gpl-2.0             gnu general public license(?: gpl)?(?: version)? v?2(?: 0)?
gpl-2.0             (?:gnu )?gpl(?: version)? v?2(?: 0)?
gpl-2.0             gplv2
gpl-3.0             gnu general public license(?: gpl)?(?: version)? v?3(?: 0)?
gpl-3.0             (?:gnu )?gpl(?: version)? v?3(?: 0)?
gpl-3.0             gplv3
lgpl-2.1            (?:gnu )?lesser general public license(?: version)? v?2 1
lgpl-2.1            lgpl v?2 1
lgpl-2.1            lgplv2 1
lgpl-3.0            (?:gnu )?lesser general public license(?: version)? v?3(?: 0)?
lgpl-3.0            lgpl v?3(?: 0)?
lgpl-3.0            lgplv3
mpl-1.1             mozilla public license(?: version| v)? v?1 1
mpl-2.0             mozilla public license(?: version| v)? v?2 0
mpl-2.0             mpl v?2 0
"""

# Unversioned license names, including licenses that have only one version.
NAMES = r"""
0bsd                zero clause bsd(?: license)?
afl                 academic free license
agpl                (?:gnu )?affero (?:general public license|gpl)
apsl                apple public source license
artistic            (?:perl|clarified) artistic license
bsd                 bsd(?: style)? licensed?
bsl-1.0             boost software license
busl-1.1            business source license
cc-by               creative commons attribution
cc-by-nc            cc by nc
cc-by-nc            creative commons attribution (?:noncommercial|non commercial)
cc-by-nc-nd         cc by nc nd
cc-by-nc-nd         creative commons attribution (?:noncommercial|non commercial) (?:noderiv\w+|no deriv\w+)
cc-by-nc-sa         cc by nc sa
cc-by-nc-sa         creative commons attribution (?:noncommercial|non commercial) (?:sharealike|share alike)
cc-by-nd            cc by nd
cc-by-nd            creative commons attribution (?:noderiv\w+|no deriv\w+)
cc-by-sa            cc by sa
cc-by-sa            creative commons attribution (?:sharealike|share alike)
cc0-1.0             cc0(?: 1 0)?
cc0-1.0             creative commons zero
cddl                common development and distribution license
cdla                community data license agreement
cecill              cecill(?: b| c)?(?: free software)? license
cpl-1.0             common public license
ecl                 educational community license
epl                 eclipse public license
eula                end user license agreement
eupl                european union public license
gfdl                gnu free documentation license
gpl                 gnu gpl
isc                 isc license
lgpl                (?:gnu )?(?:lesser|library) general public license
lgpl                gnu lgpl
lppl                latex project public license
mit                 (?:expat|x11) mit license
mit                 mit licensed
mit-0               mit no attribution
mpl                 mozilla public license
ms-pl               microsoft public license
ms-rl               microsoft reciprocal license
mulanpsl            mulan permissive software license
ncsa                ncsa open source license
odbl-1.0            open database license
odc-by-1.0          open data commons attribution license
ofl                 open font license
ogl-uk              open government license
openrail            (?:creativeml|bigscience|bigcode) openrail
osl                 open software license
pddl-1.0            public domain dedication and license
polyform            polyform (?:noncommercial|shield|strict|small business) license
postgresql          postgresql license
python-2.0          python software foundation license
sspl-1.0            server side public license
upl-1.0             universal permissive license
w3c                 w3c software(?: and document)?(?: notice and)? license
wtfpl               wtfpl
zlib                zlib(?: libpng)? license
zpl                 zope public license
"""

# Bare mentions of the four most common license families, matched literally. All other rules take precedence.
MENTIONS = r"""
gpl                 gnu general public license
apache              apache license
cc-by               cc by
mit                 mit license
"""
