"""Column functions: payload codecs, tokenizing and rendering, all JVM-side where possible."""
