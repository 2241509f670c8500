"""Default license notice templates for the license scanner."""

# Templates by SPDX identifier: the phrase that names a license, and the opening of its standard
# text. Names are trimmed to the words that distinguish a license from related ones.
TEMPLATES = {
    "AGPL": ["GNU Affero General Public License"],
    "All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied.""",
    ],
    "BSD": [
        "under the BSD license",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL": ["terms of the GNU General Public License"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies."""
    ],
    "LGPL": ["GNU Lesser General Public License"],
    "MIT": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
