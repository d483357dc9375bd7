"""Reference texts used as training data and match templates by the licence classifier."""

# Standard notices and well-known sentences for each licence family.
NOTICES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 license",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ),
    "cc-by-nc": (
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA",
    ),
    "cc-by-sa": (
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
    ),
    "gpl": (
        "Licensed under the GNU General Public License",
        "Released under the GNU GPL, version 2 or later",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Sentences that share vocabulary with licence notices but belong to none of the families above.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car",
    "The restaurant is licensed under the local alcohol act",
    "The prisoner was released under the terms of an amnesty",
    "She studied physics at MIT",
    "The Apache web server is version 2.4",
    "The museum is open to the general public free of charge",
    "All seats are reserved",
    "Human rights are the foundation of a free society",
    "The bill passed the House of Commons without modification",
    "Licensed under the Example Corporation Evaluation License",
    "Mozilla released a new version of its browser",
    "A copy of this file is available to any person who asks for permission",
    "SPDX-License-Identifier: LicenseRef-Other",
)

# Stop words. Unigrams and bigrams made up only of these carry no licence information.
FUNCTION_WORDS = "a an and any are as at be by for in into is it may no of or the this to with you".split()
