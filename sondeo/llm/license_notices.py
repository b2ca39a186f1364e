"""Texts of common licences and of the notices that refer to them.

Identifier first, then a notice or a passage that stands in every copy.
"""

from pkgutil import get_data

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
     and associated documentation files (the "Software"), to deal in the Software without restriction,
     including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
     and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
     subject to the following conditions: The above copyright notice and this permission notice shall be
     included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU General Public License as published by the Free Software Foundation"""),
    ("LGPL", """This library is free software; you can redistribute it and/or modify it under the terms of the
     GNU Lesser General Public License as published by the Free Software Foundation"""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: Redistributions of source code must retain the above
     copyright notice, this list of conditions and the following disclaimer."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
     fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
     copies."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU Affero General Public License as published by the Free Software Foundation"""),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License v1.0"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License 2.0"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License v. 2.0"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the
     authors be held liable for any damages arising from the use of this software. Permission is granted to anyone
     to use this software for any purpose, including commercial applications, and to alter it and redistribute it
     freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you
     must not claim that you wrote the original software. If you use this software in a product, an acknowledgment
     in the product documentation would be appreciated but is not required. 2. Altered source versions must be
     plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not
     be removed or altered from any source distribution."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring
     rights to this work."""),
]

# Creative Commons terms by their short names; versions before 4.0 say NoDerivs.
TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                       ("4.0", "International")):
    for short, terms in TERMS.items():
        if version != "4.0":
            terms = terms.replace("NoDerivatives", "NoDerivs")
        spellings = {terms, terms.replace("ShareAlike", "Share Alike")}
        NOTICES.append((f"CC-{short}-{version}", f"Licensed under CC {short} {version}."))
        for spelling in sorted(spellings):
            # national versions end in a country's name
            NOTICES.append((f"CC-{short}-{version}", f"licensed under a Creative Commons {spelling} {version}"))
            NOTICES.append((f"CC-{short}-{version}",
                            f"This work is licensed under a Creative Commons {spelling} {version} {scope} License."))

# Licences kept as whole texts, a file each.
WHOLE_TEXTS = """
Apache-2.0 Artistic-1.0-Perl BSL-1.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0
MPL-1.1 MPL-2.0 Unlicense
""".split()


def templates() -> list[tuple[str, str]]:
    """All notices and whole texts."""
    return NOTICES + [(name, get_data("sondeo.llm", f"license_texts/{name}.txt").decode()) for name in WHOLE_TEXTS]
