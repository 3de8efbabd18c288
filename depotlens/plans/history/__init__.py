"""Jobs that analyse the upload history."""
