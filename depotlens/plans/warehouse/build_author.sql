SELECT handle AS author, fullname AS name FROM src_auths
