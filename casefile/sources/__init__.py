"""Raw readers, validating loaders with quarantine, LIBSVM codecs and file sinks."""
