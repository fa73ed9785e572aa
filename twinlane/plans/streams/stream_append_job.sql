SELECT post.* FROM ${cleaned_messages}
