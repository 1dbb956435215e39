"""Named, domain-level analyses built from the generic operators."""
