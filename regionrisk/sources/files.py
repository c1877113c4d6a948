"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def join(location: str, *names: str) -> str:
    """Append path components to `location`, which may be a URI."""
    return "/".join([str(location).rstrip("/"), *names])


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if the folder does not exist."""
    filesystem, path = resolve_path(spark, folder)
    if not filesystem.isDirectory(path):
        return []
    # Concatenate the paths in the JVM: one Py4J call per name would slow down every streaming micro-batch.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    filesystem, path = resolve_path(spark, folder)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    filesystem, path = resolve_path(spark, source)
    if not filesystem.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def create_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file. Fails if the location already exists."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, location: str, length: int) -> bytes:
    """Read up to `length` bytes from the start of a file."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()
