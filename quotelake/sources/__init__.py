"""Page sources: the live API, recorded responses, and files in a landing folder."""
