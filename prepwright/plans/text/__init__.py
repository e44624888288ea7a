"""Word counts over lines of text and over long documents."""
