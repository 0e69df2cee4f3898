"""Default notice templates for the license scan."""

# Common notices and standard headers of public licenses, keyed by SPDX identifier.
LICENSE_TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        """nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission.""",
    ),
    "ISC": (
        "SPDX-License-Identifier: ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted""",
    ),
    "MPL-2.0": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0",
        """under the terms of the GNU General Public License as published by the Free Software
        Foundation; either version 2 of the License""",
    ),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0",
        """under the terms of the GNU General Public License as published by the Free Software
        Foundation, either version 3 of the License""",
    ),
    "LGPL-2.1": (
        "SPDX-License-Identifier: LGPL-2.1",
        """under the terms of the GNU Lesser General Public License as published by the Free
        Software Foundation; either version 2.1 of the License""",
    ),
    "LGPL-3.0": (
        "SPDX-License-Identifier: LGPL-3.0",
        """under the terms of the GNU Lesser General Public License as published by the Free
        Software Foundation, either version 3 of the License""",
    ),
    "AGPL-3.0": (
        "SPDX-License-Identifier: AGPL-3.0",
        """under the terms of the GNU Affero General Public License as published by the Free
        Software Foundation, either version 3 of the License""",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}
