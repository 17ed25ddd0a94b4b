"""The graph library stands on its own: only the corpus operators import each other."""

import pathlib

import repograph


def test_nothing_outside_the_corpus_package_imports_it():
    root = pathlib.Path(repograph.__file__).parent
    modules = [p for p in root.rglob("*.py") if "llm" not in p.relative_to(root).parts]
    assert modules
    assert [p.name for p in modules if "repograph.llm" in p.read_text() or "import llm" in p.read_text()] == []
