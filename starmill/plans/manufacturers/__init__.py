"""Entity resolution for manufacturers: map spelling variants to one canonical name per company."""
