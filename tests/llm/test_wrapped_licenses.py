"""License notices that are wrapped over several lines."""

from __future__ import annotations

from trawl.llm.licenses import scan_licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_wrapped_notices(spark):
    narrow = "\n".join(f" * {word}" for word in BSD.split())
    apart = "All of it.\n" + "word " * 40 + "\nThe rights are hers.\n" + "word " * 40 + "\nA reserved seat."
    texts = [MIT, BSD, "/*\n" + narrow + "\n */", apart]
    found = {r.row.i: r.labels for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()}
    assert found == {0: "mit", 1: "bsd", 2: "bsd", 3: ""}
